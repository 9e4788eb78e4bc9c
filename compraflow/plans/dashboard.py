"""Both dashboard pages for every year, from tables published once.

refresh_dashboard publishes the award and item tables (compraflow.plans.tables) and answers
the pages from them. All years are answered together: every ranking keeps the first rows
of each year in one pass, so the number of scans does not depend on the number of years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from compraflow.operators.items import breakdown_of, description_totals_of, leading_item_buyers, leading_items
from compraflow.operators.ranking import top_per_year
from compraflow.operators.reuse import computed_once
from compraflow.operators.search import ROW_KEY
from compraflow.operators.spend import TOTAL_TYPE, available_years, cube_top_buyers, spend_cube
from compraflow.plans.tables import published_tables, refresh_snapshot
from compraflow.plans.views import shape, stack

DASHBOARD_DDL = (
    "year INT, section STRING, position INT, label STRING, total_m DECIMAL(38,10), share DOUBLE, "
    "event_ts TIMESTAMP_NTZ, tender_id STRING, title STRING, supplier STRING, "
    "item_code STRING, item_description STRING, buyer STRING, value DECIMAL(38,10), flag BOOLEAN"
)


def overview_of_every_year(awards: DataFrame, top_year: int = 10, top_all: int = 20, top_rows: int = 30) -> DataFrame:
    """The overview page of each year in the award table, and once, with a null year, what no year changes."""
    c = F.col
    cube = computed_once(spend_cube(awards))
    dated = cube.where(c("year").isNotNull())
    total = F.sum("total_m").cast(TOTAL_TYPE).alias("total_m")
    methods = dated.groupBy("year", "method").agg(total)
    positive = methods.where("total_m > 0").withColumn("_value", c("total_m").cast("double"))
    share = c("_value") / F.sum("_value").over(Window.partitionBy("year"))
    by_total = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("total_m"), "method"))
    buyers = dated.where("named > 0").groupBy("year", "buyer").agg(total)
    order = [F.desc("amount"), *[F.asc_nulls_first(k) for k in ROW_KEY]]
    largest = top_per_year(awards.where(c("year").isNotNull()), order, top_rows)
    ends = awards.agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last")).where(c("first").isNotNull())
    days = ends.select(F.posexplode(F.array("first", "last")).alias("place", "day"))
    of_year = {"year": c("year")}
    return stack([
        shape(methods, DASHBOARD_DDL, "method_totals", **of_year, position=by_total, label=c("method"), total_m=c("total_m")),
        shape(
            dated.groupBy("year", "month").agg(total), DASHBOARD_DDL, "monthly_spend",
            **of_year, position=c("month"), total_m=c("total_m"),
        ),
        shape(positive, DASHBOARD_DDL, "method_share", **of_year, position=by_total, label=c("method"), total_m=c("total_m"), share=share),
        shape(
            top_per_year(buyers, [F.desc("total_m"), F.asc("buyer")], top_year), DASHBOARD_DDL, "top_buyers_year",
            **of_year, position=c("rank"), label=c("buyer"), total_m=c("total_m"),
        ),
        shape(
            largest, DASHBOARD_DDL, "top_awards", **of_year, position=c("rank"), label=c("buyer"), total_m=c("amount_m"),
            event_ts=c("event_ts"), tender_id=c("tender_id"), title=c("title"), supplier=c("supplier"),
        ),
        shape(
            cube_top_buyers(cube, None, top_all), DASHBOARD_DDL, "top_buyers_all_time",
            position=c("rank"), label=c("buyer"), total_m=c("total_m"),
        ),
        shape(days, DASHBOARD_DDL, "date_coverage", position=c("place") + 1, event_ts=F.date_trunc("day", "day")),
        shape(
            available_years(dated), DASHBOARD_DDL, "available_years",
            position=F.row_number().over(Window.orderBy("year")), value=c("year"), flag=c("is_default"),
        ),
    ])


def item_page_of_every_year(items: DataFrame, years: DataFrame, measure: str = "amount", k: int = 20) -> DataFrame:
    """The item page, with its item and buyer pairs, of each row of years (year); those without items get their flags."""
    c = F.col
    rows = items.join(F.broadcast(years), "year", "left_semi")
    leading, pairs = leading_items(rows, measure, k), computed_once(leading_item_buyers(rows, measure, k))
    breakdown = breakdown_of(rows, leading, measure)
    sums = pairs.groupBy("year").agg(F.sum("total").alias("top"))
    # A year with item rows has leading items.
    flags = years.join(leading.select("year", F.lit(True).alias("has_items")).distinct(), "year", "left").join(sums, "year", "left")
    item = {"year": c("year"), "item_code": c("item_code"), "item_description": c("item_description")}
    return stack([
        shape(pairs, DASHBOARD_DDL, "top", **item, position=c("rank"), buyer=c("buyer"), value=c("total")),
        shape(breakdown, DASHBOARD_DDL, "breakdown", **item, position=c("item_rank"), buyer=c("buyer"), value=c("value")),
        shape(
            description_totals_of(breakdown, leading, measure), DASHBOARD_DDL, "description_totals",
            year=c("year"), position=c("item_rank"), item_description=c("item_description"), value=c("total"),
        ),
        shape(flags, DASHBOARD_DDL, "no_items", year=c("year"), flag=c("has_items").isNull()),
        shape(flags, DASHBOARD_DDL, "top_sum_zero", year=c("year"), flag=F.coalesce(c("top"), F.lit(0)) == 0),
    ])


def dashboard_pages(awards: DataFrame, items: DataFrame) -> DataFrame:
    """Both pages of every year that the award table has, as one table (DASHBOARD_DDL)."""
    # One row per year.
    years = computed_once(available_years(awards).select("year"))
    return overview_of_every_year(awards).unionByName(item_page_of_every_year(items, years))


def refresh_dashboard(packages: DataFrame, root: str) -> DataFrame:
    """Publish both tables from the packages under root and return the pages of every year in them.

    If the build fails, the exception propagates and the tables published before stay current.
    """
    refresh_snapshot(packages, root)
    return dashboard_pages(*published_tables(packages.sparkSession, root))
