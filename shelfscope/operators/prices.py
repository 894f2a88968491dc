"""What products usually cost, and what prices tell about sales.

Input are sales lines with the number of ``units`` (``clean.extract_units``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.yoy import week_next_year
from shelfscope.storage import saved

#: Sales values keyed in cents instead of whole units are this many times too large.
SLIP = 100
#: A price so many times the usual one is a slip rather than a dear line.
SLIP_PRICE = 50
#: Bins of prices per unit of their logarithm, each 1 % wide.
PRICE_BINS = 100


def is_finite(x: Column) -> Column:
    """False for null, NaN and infinities."""
    return F.coalesce(F.abs(x) < float("inf"), F.lit(False))


def unit_price() -> Column:
    """Sales per unit, or null unless it is a finite number above 0."""
    price = F.try_divide("Sales_Excl_Tax", "units")
    return F.when((price > 0) & is_finite(price), price)


def usual_prices(priced: DataFrame, item: str) -> DataFrame:
    """(item, usual): the smallest ``price`` such that at least half of the item's lines cost that or less.

    Lines without an item or a price don't count. Prices are counted in narrow bins
    first, and only those of the bin in the middle are put in order. So no task
    sorts all prices of an item, however many lines it has.
    """
    priced = priced.where(F.col(item).isNotNull() & F.col("price").isNotNull()).select(item, "price", F.floor(F.log("price") * PRICE_BINS).alias("bin"))
    of_item = Window.partitionBy(item)
    bins = priced.groupBy(item, "bin").agg(F.count(F.lit(1)).alias("n")).select(
        item, "bin", "n", F.sum("n").over(of_item).alias("lines"), (F.sum("n").over(of_item.orderBy("bin")) - F.col("n")).alias("below"))
    middle = bins.where((2 * F.col("below") < F.col("lines")) & (2 * (F.col("below") + F.col("n")) >= F.col("lines"))).drop("n")
    prices = priced.join(middle, [item, "bin"]).groupBy(item, "lines", "below", "price").agg(F.count(F.lit(1)).alias("n"))
    up_to = F.col("below") + F.sum("n").over(of_item.orderBy("price"))
    return prices.withColumn("up_to", up_to).where(2 * F.col("up_to") >= F.col("lines")).groupBy(item).agg(F.min("price").alias("usual"))


def correct_slips(lines: DataFrame, item: str = "Unknown_2") -> DataFrame:
    """``lines`` with sales values that were keyed 100 times too large corrected, and ``slip`` to tell which.

    A slip costs at least 50 times the usual price of its product. Lines without a
    product or a price stay as they are.
    """
    usual = saved(usual_prices(lines.select(item, unit_price().alias("price")), item), "usual_prices")
    slip = F.coalesce(unit_price() >= SLIP_PRICE * F.col("usual"), F.lit(False))
    found = lines.join(usual, item, "left").withColumn("slip", slip)
    return found.withColumn("Sales_Excl_Tax", F.when(F.col("slip"), F.col("Sales_Excl_Tax") / SLIP).otherwise(F.col("Sales_Excl_Tax"))).select(*lines.columns, "slip")


def explain_change(lines: DataFrame, start: int, end: int, group: str = "Category_Name", item: str = "Unknown_2") -> DataFrame:
    """Year-over-year change in sales per ``group``, split into the effects of volume, prices and the rest.

    For an item sold in both years, the change in units at last year's mean price is
    the volume effect, and what remains of its change the price effect. The rest is
    the change from items sold in one year only and from lines without item or units.
    """
    week, sales = F.col("Fiscal_Week"), F.col("Sales_Excl_Tax")
    years = {"1": week.between(start, end), "0": week_next_year(week).between(start, end)}
    usable = F.col(item).isNotNull() & sales.isNotNull() & is_finite(F.col("units"))
    total = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))
    sums = [column for year, inside in years.items() for column in (
        total(inside & usable, sales).alias(f"s{year}"), total(inside & usable, F.col("units")).alias(f"q{year}"), total(inside & ~usable, sales).alias(f"rest{year}"))]
    items = lines.where(years["1"] | years["0"]).groupBy(group, item).agg(*sums)
    s1, q1, rest1, s0, q0, rest0 = (F.col(name) for name in ("s1", "q1", "rest1", "s0", "q0", "rest0"))
    both = (q1 > 0) & (q0 > 0)
    return items.groupBy(group).agg(
        F.sum(s1 + rest1).alias("sales_this_year"), F.sum(s0 + rest0).alias("sales_last_year"),
        total(both, F.try_divide((q1 - q0) * s0, q0)).alias("volume_effect"),
        total(both, s1 - F.try_divide(q1 * s0, q0)).alias("price_effect"),
        F.sum(rest1 - rest0 + F.when(both, 0.0).otherwise(s1 - s0)).alias("other_effect"))
