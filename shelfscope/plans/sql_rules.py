"""The parsing and rounding rules written as DuckDB SQL text.

Used to build the reference SQL that tests run in DuckDB against the same
tables, as an independent statement of what each job computes.
"""

KEY_LIST = (
    "Promotion, Sales_Channel, State, Category_Name, Sub_Category_Name, Unknown_3, Unknown_2, "
    "Chain, Store, Supplier, Region, Area, Cluster, Unknown_1, Pack_Size"
)
DIM_NAMES = [k.strip() for k in KEY_LIST.split(",")]


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def num(x: str) -> str:
    """NUM(t) in DuckDB."""
    t = trim_ws(x)
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$') "
        f"THEN TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE) "
        f"WHEN regexp_matches(lower({t}), '^[+]?(inf|infinity)$') THEN 'inf'::DOUBLE "
        f"WHEN regexp_matches(lower({t}), '^-(inf|infinity)$') THEN '-inf'::DOUBLE "
        f"WHEN lower({t}) = 'nan' OR {t} IN ('+NaN', '-NaN') THEN 'nan'::DOUBLE END)"
    )


def extracted_units(x: str) -> str:
    """The number in text like 'Units_12' or '12'."""
    return f"(CASE WHEN contains({x}, 'Units_') THEN {num(f"split_part({x}, '_', 2)")} ELSE {num(x)} END)"


def week(x: str) -> str:
    """Integer week code W: trimmed whole 32-bit number, else 0."""
    t = trim_ws(x)
    return f"COALESCE(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END, 0)"


def year(w: str) -> str:
    return f"CAST(trunc({w} / 100) AS INTEGER)"


def round2(x: str) -> str:
    """Round half away from zero on the shortest decimal form of a double."""
    return (
        f"(CASE WHEN isnan({x}) OR isinf({x}) THEN {x} "
        f"ELSE CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END)"
    )


def digits(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({d}) > 0 THEN CAST({d} AS DOUBLE) END)"


def clean_lines_cte() -> str:
    """CTE ``clean``: dims, W, S (rounded sales), U (units cleaned with the exact median)."""
    x = num("Units_Sold")
    return f"""
med AS (
  SELECT quantile_disc(x, 0.5) AS m FROM (SELECT {x} AS x FROM retail_sales_raw) WHERE x IS NOT NULL AND NOT isnan(x)
),
clean AS (
  SELECT {KEY_LIST}, {week('Fiscal_Week')} AS W, {round2('Sales_Excl_Tax')} AS S,
    {round2(f"CASE WHEN {x} IS NULL OR isnan({x}) THEN (SELECT m FROM med) WHEN {x} < 0 THEN 0.0 WHEN {x} = 0 THEN (SELECT m FROM med) ELSE {x} END")} AS U
  FROM retail_sales_raw
)"""


def filter_sql(filters: dict) -> str:
    if not filters:
        return "TRUE"
    return " AND ".join(f"{k} = '{v}'" for k, v in filters.items())


def yoy_join_sql(start: int, end: int, filters: dict) -> str:
    """Baseline form: full outer join of this year and shifted last year, filters after."""
    on = " AND ".join(f"t.{k} = l.{k}" for k in DIM_NAMES + ["W"])
    co = ", ".join(f"COALESCE(t.{k}, l.{k}) AS {k}" for k in DIM_NAMES)
    return f"""WITH {clean_lines_cte().strip()},
t AS (SELECT * FROM clean WHERE W BETWEEN {start} AND {end} AND {filter_sql(filters)}),
l AS (SELECT {KEY_LIST}, W + 100 AS W, S, U FROM clean WHERE W + 100 BETWEEN {start} AND {end} AND {filter_sql(filters)}),
j AS (
  SELECT {co}, COALESCE(t.W, l.W) AS Fiscal_Week,
    t.U AS Units_This_Year, t.S AS Sales_This_Year, l.U AS Units_Last_Year, l.S AS Sales_Last_Year,
    (t.W IS NOT NULL AND l.W IS NOT NULL) AS matched
  FROM t FULL OUTER JOIN l ON {on}
)"""


def yoy_totals_sql(start: int, end: int, filters: dict) -> str:
    return yoy_join_sql(start, end, filters) + """
SELECT sum(Sales_This_Year) AS Sales_This_Year, sum(Sales_Last_Year) AS Sales_Last_Year,
  CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS matched FROM j"""


def yoy_compare_sql(start: int, end: int, filters: dict) -> str:
    return yoy_join_sql(start, end, filters) + f"""
SELECT {KEY_LIST}, CAST(Fiscal_Week AS INTEGER) AS Fiscal_Week, Units_This_Year, Sales_This_Year,
  Units_Last_Year, Sales_Last_Year FROM j"""
