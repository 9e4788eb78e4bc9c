"""Report-ready tables: readable method labels and totals written as whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compraflow.functions.text import method_label, whole_number_text
from compraflow.operators.items import item_description_totals
from compraflow.operators.spend import spend_by_method


def method_totals_report(awards: DataFrame, year: int) -> DataFrame:
    """Method totals of a year with labels and text totals in whole millions ('54.138M')."""
    totals = spend_by_method(awards, year)
    return totals.select(
        "method",
        method_label(F.col("method")).alias("label"),
        "total_m",
        whole_number_text(F.col("total_m"), "M").alias("total_text"),
    )


def item_totals_report(items: DataFrame, year: int, measure: str = "amount", k: int = 20) -> DataFrame:
    """Leading item descriptions with text totals: amounts in whole millions, quantities plain."""
    totals = item_description_totals(items, year, measure, k)
    suffix = "M" if measure == "amount" else ""
    return totals.select(
        "item_rank", "item_description", "total", whole_number_text(F.col("total"), suffix).alias("total_text")
    )
