"""Whole pages as one long-format DataFrame each.

A page is several small results (totals, rankings, flags), stacked into one table
with a `section` column; columns that a section does not use are null. The
overview's totals derive from one small spend cube (see compraflow.operators.spend);
the other sections aggregate the rows directly, each reading only its own columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from compraflow.operators.items import breakdown_of, description_totals_of, item_measure_check, leading_items, top_items
from compraflow.operators.reuse import computed_once
from compraflow.operators.filters import filter_year
from compraflow.operators.prototype import amount_bounds, facet_statuses, filtered_monthly_spend, filtered_top_buyers
from compraflow.operators.spend import (
    cube_method_share,
    cube_method_totals,
    cube_monthly,
    cube_top_buyers,
    spend_cube,
    top_awards,
)

OVERVIEW_DDL = (
    "section STRING, position INT, label STRING, total_m DECIMAL(38,10), share DOUBLE, "
    "event_ts TIMESTAMP_NTZ, tender_id STRING, title STRING, supplier STRING"
)
ITEM_PAGE_DDL = (
    "section STRING, position INT, item_code STRING, item_description STRING, buyer STRING, "
    "value DECIMAL(38,10), flag BOOLEAN"
)
PROTOTYPE_DDL = "section STRING, position INT, label STRING, value DECIMAL(34,4)"


def shape(df: DataFrame, ddl: str, section: str, **columns) -> DataFrame:
    """Project df onto the page schema: given columns mapped, the rest null."""
    out = []
    for field in ddl.split(", "):
        name, kind = field.split(" ", 1)
        if name == "section":
            out.append(F.lit(section).alias(name))
        elif name in columns:
            out.append(columns[name].cast(kind).alias(name))
        else:
            out.append(F.lit(None).cast(kind).alias(name))
    return df.select(*out)


def stack(parts: Sequence[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def yearly_overview(awards: DataFrame, year: int, top_year: int = 10, top_all: int = 20, top_rows: int = 30) -> DataFrame:
    """The overview page of one year.

    Sections: method_totals, monthly_spend, method_share, top_buyers_year,
    top_buyers_all_time and top_awards. The first five derive from one spend
    cube, so the award rows are scanned once for them and once for the top awards.
    """
    c = F.col
    cube = computed_once(spend_cube(awards))
    # The few methods, largest first.
    by_total = F.row_number().over(Window.orderBy(F.desc("total_m"), "method"))
    parts = [
        shape(
            cube_method_totals(cube, year), OVERVIEW_DDL, "method_totals",
            position=by_total, label=c("method"), total_m=c("total_m"),
        ),
        shape(cube_monthly(cube, year), OVERVIEW_DDL, "monthly_spend", position=c("month"), total_m=c("total_m")),
        shape(
            cube_method_share(cube, year), OVERVIEW_DDL, "method_share",
            position=by_total, label=c("method"), total_m=c("total_m"), share=c("share"),
        ),
        shape(
            cube_top_buyers(cube, year, top_year), OVERVIEW_DDL, "top_buyers_year",
            position=c("rank"), label=c("buyer"), total_m=c("total_m"),
        ),
        shape(
            cube_top_buyers(cube, None, top_all), OVERVIEW_DDL, "top_buyers_all_time",
            position=c("rank"), label=c("buyer"), total_m=c("total_m"),
        ),
        shape(
            top_awards(awards, year, top_rows), OVERVIEW_DDL, "top_awards",
            position=c("rank"), label=c("buyer"), total_m=c("amount_m"), event_ts=c("event_ts"),
            tender_id=c("tender_id"), title=c("title"), supplier=c("supplier"),
        ),
    ]
    return stack(parts)


def item_ranking_view(
    items: DataFrame, year: int, measure: str = "amount", by_buyer: bool = True, k: int = 20
) -> DataFrame:
    """The item page of one year for a measure and view.

    Sections: top (items, or item and buyer pairs with by_buyer), breakdown (every
    buyer of the leading items), description_totals, and the two flags no_items
    and top_sum_zero.
    """
    c = F.col
    rows = filter_year(items, year)
    leading = leading_items(rows, measure, k)
    breakdown = breakdown_of(rows, leading, measure)
    flags = item_measure_check(items, year, measure, by_buyer, k)
    parts = [
        shape(
            top_items(items, year, measure, by_buyer, k), ITEM_PAGE_DDL, "top",
            position=c("rank"), item_code=c("item_code"), item_description=c("item_description"),
            buyer=c("buyer") if by_buyer else F.lit(None), value=c("total"),
        ),
        shape(
            breakdown, ITEM_PAGE_DDL, "breakdown",
            position=c("item_rank"), item_code=c("item_code"), item_description=c("item_description"),
            buyer=c("buyer"), value=c("value"),
        ),
        shape(
            description_totals_of(breakdown, leading, measure), ITEM_PAGE_DDL, "description_totals",
            position=c("item_rank"), item_description=c("item_description"), value=c("total"),
        ),
        shape(flags, ITEM_PAGE_DDL, "no_items", flag=c("no_items")),
        shape(flags, ITEM_PAGE_DDL, "top_sum_zero", flag=c("top_sum_zero")),
    ]
    return stack(parts)


def prototype_view(
    rows: DataFrame,
    year: int | None = None,
    buyers: Sequence[str] = (),
    suppliers: Sequence[str] = (),
    statuses: Sequence[str] = (),
    k: int = 10,
) -> DataFrame:
    """The filter prototype page over supplier award rows.

    Sections: status_choices (first-seen order), buyer_choices and supplier_choices (those of
    the year, or of all rows without one), year_choices, amount_low and amount_high (the default
    range), monthly_spend and top_buyers for the chosen lists and the default range.
    """
    c = F.col
    bounds = amount_bounds(rows)
    of_year = rows if year is None else filter_year(rows, year)
    choices = lambda frame, column: frame.where(c(column).isNotNull()).select(column).distinct()
    chosen = (year, buyers, suppliers, statuses)
    parts = [
        shape(facet_statuses(rows), PROTOTYPE_DDL, "status_choices", position=c("position"), label=c("award_status")),
        shape(choices(of_year, "buyer"), PROTOTYPE_DDL, "buyer_choices", label=c("buyer")),
        shape(choices(of_year, "supplier"), PROTOTYPE_DDL, "supplier_choices", label=c("supplier")),
        shape(choices(rows, "year"), PROTOTYPE_DDL, "year_choices", position=c("year")),
        shape(bounds, PROTOTYPE_DDL, "amount_low", value=c("low")),
        shape(bounds, PROTOTYPE_DDL, "amount_high", value=c("high")),
        shape(filtered_monthly_spend(rows, *chosen), PROTOTYPE_DDL, "monthly_spend", position=c("month"), value=c("total")),
        shape(
            filtered_top_buyers(rows, *chosen, k), PROTOTYPE_DDL, "top_buyers",
            position=c("rank"), label=c("buyer"), value=c("total"),
        ),
    ]
    return stack(parts)
