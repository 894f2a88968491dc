"""Year-over-year (YoY) comparison of sales.

Input is the cleaned sales table (``clean_sales``): 15 dimensions, integer
``Fiscal_Week`` (W), cleaned ``Units_Sold`` (U), rounded ``Sales_Excl_Tax``
(S), and optionally the ``Year`` / ``Week`` partition columns.

Semantics. For a week range [start, end], this-year lines T have
start <= W <= end and last-year lines L have start <= W + 100 <= end, their
week taken as W + 100. A T line and an L line pair when all 15 dimensions and
the week are equal and none is null; repeated keys multiply, as in a full
outer join of the two sides.

Plans. Dimension and week predicates are applied to both inputs before any
join or grouping (Catalyst cannot push a predicate on coalesced keys below a
full outer join). They name the ``Year`` and ``Week`` partition columns as well,
so the scan of a saved table opens the weeks asked about and no others.
Totals need no join at all: per key, a T line counts once per L partner
(once if none), so one grouping on the key with conditional sums gives the
same numbers as summing the joined rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import is_real_week, round2, week_number, week_year
from shelfscope.schema import DIMS, KEYS
from shelfscope.storage import spread

DEFAULT_START = 202301
DEFAULT_END = 202326
DEFAULT_FILTERS = {"State": "State_3"}


def dimension_filter(df: DataFrame, filters: Mapping[str, str] | None) -> Column:
    """AND of exact equalities for a WHERE clause (a null never passes).

    Plain equalities reach the Parquet reader as pushed filters. A column
    the table lacks, or a null value, matches nothing.
    """
    cond = F.lit(True)
    for dim, value in (filters or {}).items():
        if dim not in df.columns or value is None:
            return F.lit(False)
        cond = cond & (F.col(dim) == F.lit(value))
    return cond


def _in_weeks(df: DataFrame, lo: int, hi: int) -> Column:
    """lo <= W <= hi, said of the partition columns too where the table has them, so that a scan opens those weeks only."""
    inside = F.col("Fiscal_Week").between(lo, hi)
    if {"Year", "Week"} <= set(df.columns):
        inside = inside & (F.col("Year") * 100 + F.col("Week")).between(lo, hi)
    return inside


def this_year_lines(df: DataFrame, start: int, end: int, filters=None) -> DataFrame:
    return df.where(dimension_filter(df, filters) & _in_weeks(df, start, end))


def last_year_lines(df: DataFrame, start: int, end: int, filters=None) -> DataFrame:
    return df.where(dimension_filter(df, filters) & _in_weeks(df, start - 100, end - 100))


def yoy_compare(df: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END,
                filters: Mapping[str, str] | None = None) -> DataFrame:
    """Row-level comparison: each T line beside its L partners (full outer join)."""
    ty = this_year_lines(df, start, end, filters).select(
        *DIMS, F.col("Fiscal_Week"),
        F.col("Units_Sold").alias("Units_This_Year"),
        F.col("Sales_Excl_Tax").alias("Sales_This_Year"),
    )
    ly = last_year_lines(df, start, end, filters).select(
        *DIMS, week_next_year(F.col("Fiscal_Week")).alias("Fiscal_Week"),
        F.col("Units_Sold").alias("Units_Last_Year"),
        F.col("Sales_Excl_Tax").alias("Sales_Last_Year"),
    )
    joined = ty.join(ly, on=KEYS, how="full")
    return joined.select(*KEYS, "Units_This_Year", "Sales_This_Year", "Units_Last_Year", "Sales_Last_Year")


def week_next_year(w: Column) -> Column:
    """The same week one year later; null beyond the largest 32-bit number."""
    return F.try_add(w, F.lit(100))


def _keyed(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def side_groups(lines: DataFrame, in_this: Column, in_last: Column, sums=None) -> DataFrame:
    """Per pairing key (dimensions and week k): lines and sales of the this-year part T and the last-year part L.

    A line is emitted as a T candidate with k = W where ``in_this`` holds, and as
    an L candidate with k = W + 100 where ``in_last`` does; it can be on both
    sides of a range longer than a year. The grouping runs partial aggregation before
    the shuffle; its key includes the week and all dimensions, so no single
    store or week makes a hot partition.

    ``sums`` maps names to the measures added up per side, as ``<name>T`` and
    ``<name>L``; by default the sales, as s.
    """
    w = F.col("Fiscal_Week")
    sums = sums or {"s": F.col("Sales_Excl_Tax")}
    measures = [value.alias(name) for name, value in sums.items()]
    sides = F.filter(
        F.array(
            F.when(in_this, F.struct(F.lit(True).alias("t"), w.alias("k"))),
            F.when(in_last & week_next_year(w).isNotNull(), F.struct(F.lit(False).alias("t"), week_next_year(w).alias("k"))),
        ),
        lambda x: x.isNotNull(),
    )
    exploded = lines.select(*DIMS, *measures, F.explode(sides).alias("_e")).select(*DIMS, *sums, "_e.*")
    counts = [F.count_if(F.col("t")).alias("nT"), F.count_if(~F.col("t")).alias("nL")]
    return exploded.groupBy(*DIMS, "k").agg(*counts, *(
        F.sum(F.when(side, F.col(name))).alias(name + mark) for name in sums for mark, side in (("T", F.col("t")), ("L", ~F.col("t")))))


def with_contributions(groups: DataFrame) -> DataFrame:
    """Add cT, cL (sales as the paired rows sum them) and pairs (matched rows)."""
    keyed = _keyed(DIMS + ["k"])
    return groups.select(
        "*",
        (F.col("sT") * F.when(keyed, F.greatest(F.col("nL"), F.lit(1))).otherwise(1)).alias("cT"),
        (F.col("sL") * F.when(keyed, F.greatest(F.col("nT"), F.lit(1))).otherwise(1)).alias("cL"),
        F.when(keyed, F.col("nT") * F.col("nL")).otherwise(F.lit(0)).alias("pairs"),
        (keyed & (F.col("nT") > 0) & (F.col("nL") > 0)).alias("matched_key"),
    )


def _range_groups(df, start, end, filters):
    this, last = _in_weeks(df, start, end), _in_weeks(df, start - 100, end - 100)
    return with_contributions(side_groups(df.where(dimension_filter(df, filters) & (this | last)), this, last))


def yoy_totals(df: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END,
               filters: Mapping[str, str] | None = None) -> DataFrame:
    """(Sales_This_Year, Sales_Last_Year, matched) as the row-level comparison sums them."""
    g = _range_groups(df, start, end, filters)
    return g.agg(
        F.sum("cT").alias("Sales_This_Year"),
        F.sum("cL").alias("Sales_Last_Year"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("matched"),
    )


def yoy_totals_filled(df: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END,
                      filters: Mapping[str, str] | None = None) -> DataFrame:
    """Totals rounded to cents, 0 instead of null for an empty side."""
    t = yoy_totals(df, start, end, filters)
    return t.select(
        F.coalesce(round2("Sales_This_Year"), F.lit(0.0)).alias("Total_Sales_Current_Year"),
        F.coalesce(round2("Sales_Last_Year"), F.lit(0.0)).alias("Total_Sales_Previous_Year"),
    )


def yoy_totals_dedupe(df: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END,
                      filters: Mapping[str, str] | None = None) -> DataFrame:
    """Totals counting every line once, plus the number of keys present in both years."""
    g = _range_groups(df, start, end, filters)
    return g.agg(
        F.sum("sT").alias("Sales_This_Year"),
        F.sum("sL").alias("Sales_Last_Year"),
        F.count_if("matched_key").cast("long").alias("matched_keys"),
    )


def yoy_latest_year(df: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    """Latest year in the data against the year before, whole years, no week range.

    The latest year is a one-row aggregate used as a scalar subquery; lines
    pair on the 15 dimensions and the week number within the year.
    """
    w = F.col("Fiscal_Week")
    valid = df.where(dimension_filter(df, filters) & is_real_week(w))
    staged = valid.select(*DIMS, week_year(w).alias("_y"), week_number(w).alias("_wk"),
                          F.col("Sales_Excl_Tax"))
    latest = staged.agg(F.max("_y").alias("y")).select("y").scalar()
    both = staged.where((F.col("_y") == latest) | (F.col("_y") == latest - 1))
    groups = both.groupBy(*DIMS, F.col("_wk").alias("k")).agg(
        F.count_if(F.col("_y") == latest).alias("nT"),
        F.sum(F.when(F.col("_y") == latest, F.col("Sales_Excl_Tax"))).alias("sT"),
        F.count_if(F.col("_y") != latest).alias("nL"),
        F.sum(F.when(F.col("_y") != latest, F.col("Sales_Excl_Tax"))).alias("sL"),
    )
    totals = with_contributions(groups).agg(F.sum("cT").alias("cur"), F.sum("cL").alias("prev"))
    return totals.select(
        latest.cast("int").alias("current_year"),
        (latest - 1).cast("int").alias("previous_year"),
        F.coalesce(round2("cur"), F.lit(0.0)).alias("Sales_Current_Year"),
        F.coalesce(round2("prev"), F.lit(0.0)).alias("Sales_Previous_Year"),
    )


def yoy_summary(df: DataFrame) -> DataFrame:
    """Both years' lines, sales and units per dimensions and week, for all weeks.

    Every line counts in its own week and as last year in the week a year later.
    ``pairs`` is the number of rows in which the two sides meet. A question's
    sales are the sum of one side, times the other side's lines where they meet.
    """
    w = F.col("Fiscal_Week").cast("long")
    sides = F.array(F.struct(F.lit(True).alias("this"), w.alias("week")), F.struct(F.lit(False).alias("this"), (w + 100).alias("week")))
    lines = df.select(*DIMS, "Sales_Excl_Tax", "Units_Sold", F.inline(sides))
    measures = []
    for year, side in (("this_year", F.col("this")), ("last_year", ~F.col("this"))):
        measures += [
            F.count_if(side).alias(f"lines_{year}"),
            round2(F.sum(F.when(side, F.col("Sales_Excl_Tax")))).alias(f"sales_{year}"),
            round2(F.sum(F.when(side, F.col("Units_Sold")))).alias(f"units_{year}"),
        ]
    pairs = F.when(_keyed(DIMS), F.col("lines_this_year") * F.col("lines_last_year")).otherwise(F.lit(0)).cast("long")
    return spread(lines, 2 * df.count(), *DIMS, "week").groupBy(*DIMS, F.col("week").alias("Fiscal_Week")).agg(*measures).withColumn("pairs", pairs)


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Comparison rows, each with both sales totals beside it."""
    named = totals.select(F.col("Sales_This_Year").alias("Total_Sales_This_Year"), F.col("Sales_Last_Year").alias("Total_Sales_Last_Year"))
    return rows.withColumns({name: named.select(name).scalar() for name in named.columns})


def yoy_latest_year_rows(df: DataFrame, filters: Mapping[str, str] | None = None) -> DataFrame:
    """Row-level comparison of the latest year in the data with the year before, whole years."""
    valid = df.where(dimension_filter(df, filters) & is_real_week(F.col("Fiscal_Week")))
    year = week_year(F.col("Fiscal_Week"))
    latest = valid.agg(F.max(year).alias("y")).select("y").scalar()
    side = lambda age, name: valid.where(year == latest - age).select(
        *DIMS, (F.col("Fiscal_Week") + 100 * age).alias("Fiscal_Week"),
        F.col("Units_Sold").alias(f"Units_{name}_Year"), F.col("Sales_Excl_Tax").alias(f"Sales_{name}_Year"))
    return side(0, "Current").join(side(1, "Previous"), KEYS, "full").select(
        *KEYS, "Units_Current_Year", "Sales_Current_Year", "Units_Previous_Year", "Sales_Previous_Year")


def yoy_unaligned(df: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END,
                  filters: Mapping[str, str] | None = None) -> DataFrame:
    """Parity form of the reworked comparison: Year and Week bounds filtered separately.

    Current side is the start year, previous side the year before; the two
    sides are keyed on the unshifted week, so they never pair and each line
    counts once.
    """
    sy, sw, ey, ew = int(start / 100), start % 100, int(end / 100), end % 100
    w = F.col("Fiscal_Week")
    y, wk = week_year(w), week_number(w)
    kept = df.where(dimension_filter(df, filters) & y.between(sy - 1, ey) & wk.between(sw, ew))
    if "Year" in df.columns:
        kept = kept.where(F.col("Year").between(sy - 1, ey))
    sums = kept.select(y.alias("_y"), "Sales_Excl_Tax").agg(
        F.sum(F.when(F.col("_y") == sy, F.col("Sales_Excl_Tax"))).alias("cur"),
        F.sum(F.when(F.col("_y") == sy - 1, F.col("Sales_Excl_Tax"))).alias("prev"),
    )
    return sums.select(
        F.coalesce(round2("cur"), F.lit(0.0)).alias("Total_Sales_Current_Year"),
        F.coalesce(round2("prev"), F.lit(0.0)).alias("Total_Sales_Previous_Year"),
    )


def _unpaired_sides(df: DataFrame, start: int, end: int, extra=()) -> DataFrame:
    in_t, in_l = _in_weeks(df, start, end), _in_weeks(df, start - 100, end - 100)
    return df.where(in_t | in_l).select(
        *extra,
        F.when(in_t, F.col("Sales_Excl_Tax")).alias("_t"),
        F.when(in_l, F.col("Sales_Excl_Tax")).alias("_l"),
    )


def yoy_by_dimension(df: DataFrame, dim: str = "State", start: int = DEFAULT_START,
                     end: int = DEFAULT_END) -> DataFrame:
    """Unpaired YoY sales per value of one dimension, with absolute and relative change."""
    sides = _unpaired_sides(df, start, end, [F.col(dim).alias("dim_value")])
    per = sides.groupBy("dim_value").agg(
        F.coalesce(F.sum("_t"), F.lit(0.0)).alias("sales_this_year"),
        F.coalesce(F.sum("_l"), F.lit(0.0)).alias("sales_last_year"),
    )
    change = F.col("sales_this_year") - F.col("sales_last_year")
    return per.select(
        "dim_value", "sales_this_year", "sales_last_year", change.alias("change"),
        F.when(F.col("sales_last_year") != 0, change / F.col("sales_last_year")).alias("change_pct"),
    )


def yoy_top_movers(df: DataFrame, start: int = DEFAULT_START, end: int = DEFAULT_END,
                   k: int = 10) -> DataFrame:
    """The k stores with the largest rise and the k with the largest fall.

    Per-store sums use partial aggregation, so a store holding a large share
    of lines is combined map-side; the top-k is a TakeOrderedAndProject per
    direction, never a global sort.
    """
    sides = _unpaired_sides(df.where(F.col("Store").isNotNull()), start, end, [F.col("Store")])
    per = sides.groupBy("Store").agg(
        F.coalesce(F.sum("_t"), F.lit(0.0)).alias("this_year"),
        F.coalesce(F.sum("_l"), F.lit(0.0)).alias("last_year"),
    ).withColumn("change", F.col("this_year") - F.col("last_year"))
    up = per.orderBy(F.col("change").desc(), F.col("Store").asc()).limit(k)
    down = per.orderBy(F.col("change").asc(), F.col("Store").asc()).limit(k)

    def ranked(part, direction, order):
        from pyspark.sql import Window
        win = Window.orderBy(*order)
        return part.select(
            F.lit(direction).alias("direction"),
            F.row_number().over(win).cast("int").alias("rank"),
            "Store", "this_year", "last_year", "change",
        )

    return ranked(up, "up", [F.col("change").desc(), F.col("Store").asc()]).unionByName(
        ranked(down, "down", [F.col("change").asc(), F.col("Store").asc()])
    )


def weekly_sales_series(df: DataFrame) -> DataFrame:
    """Lines, sales and units per fiscal week, with the same week's sales a year earlier."""
    weekly = df.groupBy("Fiscal_Week").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Sales_Excl_Tax").alias("sales"),
        F.sum("Units_Sold").alias("units"),
    )
    prior = weekly.select(week_next_year(F.col("Fiscal_Week")).alias("Fiscal_Week"), F.col("sales").alias("sales_last_year"))
    return weekly.join(prior, on="Fiscal_Week", how="left").select(
        "Fiscal_Week", "lines", "sales", "units", "sales_last_year")


def store_week_sales(df: DataFrame) -> DataFrame:
    """Sales per (Store, week) with the same store's sales 100 weeks-codes earlier.

    Partial aggregation collapses the skewed store before the shuffle; the
    year-earlier lookup joins the aggregate with itself, null-safe on Store.
    """
    per = df.groupBy("Store", "Fiscal_Week").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Sales_Excl_Tax").alias("sales"),
    )
    prior = per.select(
        F.col("Store").alias("_ps"), week_next_year(F.col("Fiscal_Week")).alias("_pw"),
        F.col("sales").alias("sales_last_year"),
    )
    joined = per.join(prior, (per["Store"].eqNullSafe(prior["_ps"])) & (per["Fiscal_Week"] == prior["_pw"]), "left")
    return joined.select("Store", "Fiscal_Week", "lines", "sales", "sales_last_year")
