import math

import duckdb

TABLES = ["retail_sales_raw", "field_options", "genai_filter_outputs", "yoy_questions"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def duckdb_over(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def sales_rows(spark, rows):
    """A raw sales DataFrame from dicts; unspecified columns are null."""
    from shelfscope.schema import SALES_RAW_SCHEMA
    names = SALES_RAW_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SALES_RAW_SCHEMA)
