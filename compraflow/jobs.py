"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder that holds the input tables as
Parquet (releases.parquet, packages.parquet, release_feed.parquet), runs one
question with its usual parameters and returns the result as a lazy DataFrame.
Jobs that write tables put them in a new folder under the session's checkpoint
directory (spark.checkpoint.dir), which on a cluster is shared storage.

The parameters below are the defaults of the dashboard pages: the year 2024,
the ministry used as the example buyer, top 20 items, top 10 buyers.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from compraflow.operators import audit, filters, flatten, history, items, oversight, prototype, reports, search, spend
from compraflow.plans import dashboard, tables, views
from compraflow.sources import lines, packages
from compraflow.sources.parquet import read_table
from compraflow.streaming import current_awards

YEAR = 2024
EXAMPLE_BUYER = "Ministerio de Salud Comunitaria"
CHOSEN_BUYERS = ("Ministerio de Salud Comunitaria", "Secretaría de Hacienda Local")
CHOSEN_STATUSES = ("active", "pending")
AMOUNT_RANGE = (100000, 5000000)
TOP_ITEMS = 20


def read_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed releases table (one nested row per release)."""
    return read_table(spark, f"{tables_dir}/releases.parquet")


def read_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The package documents table (uri, body, ...)."""
    return read_table(spark, f"{tables_dir}/packages.parquet")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed lines table (file_name, line_no, arrived_at, body)."""
    return read_table(spark, f"{tables_dir}/release_feed.parquet")


def awards_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award rows of the releases table, or of the published table if tables_dir is a snapshot root."""
    published = tables.current_snapshot(spark, tables_dir)
    if published:
        return tables.read_award_table(spark, published.awards)
    return flatten.flatten_awards(read_releases(spark, tables_dir))


def items_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows of the releases table, or of the published table if tables_dir is a snapshot root."""
    published = tables.current_snapshot(spark, tables_dir)
    if published:
        return tables.read_item_table(spark, published.items)
    return flatten.flatten_items(read_releases(spark, tables_dir))


def supplied_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier award rows of the filter prototype, from the releases table."""
    return flatten.flatten_supplied_awards(read_releases(spark, tables_dir))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint directory."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (shared storage) before running jobs that write tables")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def snapshot_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the tables of an input folder are published: the same place on every refresh."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (shared storage) before publishing tables")
    return f"{base.rstrip('/')}/snapshots-{hashlib.sha1(tables_dir.encode()).hexdigest()[:16]}"


# Flattening and its parts.


def flatten_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return awards_of(spark, tables_dir)


def flatten_all_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.flatten_all_releases(read_releases(spark, tables_dir))


def flatten_supplied_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplied_of(spark, tables_dir)


def flatten_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_of(spark, tables_dir)


def clean_item_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.clean_item_keys(read_releases(spark, tables_dir))


def normalize_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.normalize_quantities(read_releases(spark, tables_dir))


def normalize_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.normalize_amounts(read_releases(spark, tables_dir))


def resolve_release_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.resolve_release_date(read_releases(spark, tables_dir))


def derive_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.derive_calendar(read_releases(spark, tables_dir))


def recover_tender_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.recover_tender_id(read_releases(spark, tables_dir))


def classify_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.classify_method(read_releases(spark, tables_dir))


def link_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.link_purchase_orders(read_releases(spark, tables_dir))


def release_award_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.release_award_total(read_releases(spark, tables_dir))


# Filters.


def awards_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_year(awards_of(spark, tables_dir), YEAR)


def items_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_year(items_of(spark, tables_dir), YEAR)


def last_n_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.last_n_years(awards_of(spark, tables_dir), 3)


def filter_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_processes(awards_of(spark, tables_dir), YEAR, buyer=EXAMPLE_BUYER, method="CDI")


def filter_multi_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_multi_select(
        supplied_of(spark, tables_dir), None, buyers=CHOSEN_BUYERS, suppliers=(), statuses=CHOSEN_STATUSES
    )


def filter_amount_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_amount_range(supplied_of(spark, tables_dir), *AMOUNT_RANGE)


# Sources, quarantines and table loads.


def scan_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packages.scan_packages(read_packages(spark, tables_dir))


def scan_release_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.scan_release_lines(read_feed(spark, tables_dir))


def reject_malformed_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packages.reject_malformed_packages(read_packages(spark, tables_dir))


def quarantine_release_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.quarantine_release_lines(read_feed(spark, tables_dir))


def load_award_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load_award_table(read_packages(spark, tables_dir), new_work_dir(spark, "award-table"))


def load_item_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load_item_table(read_packages(spark, tables_dir), new_work_dir(spark, "item-table"))


def sync_award_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the release updates into a new award table and return it as it stands after the last file."""
    root = new_work_dir(spark, "current-awards")
    # A pattern, as a stream takes no path of a single file.
    updates = f"{tables_dir}/release_updates.parquet*"
    current_awards.sync_award_table(spark, updates, f"{root}/table", f"{root}/progress").awaitTermination()
    return current_awards.read_current_awards(spark, f"{root}/table")


def refresh_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both tables anew; read them with tables.published_tables(spark, snapshot_root(spark, tables_dir))."""
    return tables.refresh_snapshot(read_packages(spark, tables_dir), snapshot_root(spark, tables_dir))


def refresh_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both tables anew and return both pages of every year from them."""
    return dashboard.refresh_dashboard(read_packages(spark, tables_dir), snapshot_root(spark, tables_dir))


# Spending.


def latest_year_method_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.latest_year_method_spend(awards_of(spark, tables_dir))


def spend_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_by_method(awards_of(spark, tables_dir), YEAR)


def spend_by_method_all_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_by_method(awards_of(spark, tables_dir), YEAR, include_empty=True)


def monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.monthly_spend(awards_of(spark, tables_dir), YEAR)


def method_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.method_share(awards_of(spark, tables_dir), YEAR)


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.date_coverage(awards_of(spark, tables_dir))


def available_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.available_years(awards_of(spark, tables_dir))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.dataset_summary(awards_of(spark, tables_dir))


def top_buyers_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.top_buyers(awards_of(spark, tables_dir), YEAR, 10)


def top_buyers_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.top_buyers(awards_of(spark, tables_dir), None, 20)


def top_buyers_year_all_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.top_buyers(awards_of(spark, tables_dir), YEAR, 10, include_all_buyers=True)


def top_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.top_awards(awards_of(spark, tables_dir), YEAR, 30)


def method_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.method_totals_report(awards_of(spark, tables_dir), YEAR)


def yearly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.yearly_overview(awards_of(spark, tables_dir), YEAR)


# Items.


def item_totals_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.item_totals(items_of(spark, tables_dir), YEAR, "amount", by_buyer=False)


def item_totals_quantity_by_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.item_totals(items_of(spark, tables_dir), YEAR, "quantity", by_buyer=True)


def top_items_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.top_items(items_of(spark, tables_dir), YEAR, "amount", False, TOP_ITEMS)


def top_items_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.top_items(items_of(spark, tables_dir), YEAR, "quantity", False, TOP_ITEMS)


def top_item_buyers_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.top_items(items_of(spark, tables_dir), YEAR, "amount", True, TOP_ITEMS)


def top_item_buyers_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.top_items(items_of(spark, tables_dir), YEAR, "quantity", True, TOP_ITEMS)


def top_items_breakdown_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.top_items_breakdown(items_of(spark, tables_dir), YEAR, "amount", TOP_ITEMS)


def top_items_breakdown_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.top_items_breakdown(items_of(spark, tables_dir), YEAR, "quantity", TOP_ITEMS)


def item_description_totals_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.item_description_totals(items_of(spark, tables_dir), YEAR, "amount", TOP_ITEMS)


def item_description_totals_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.item_description_totals(items_of(spark, tables_dir), YEAR, "quantity", TOP_ITEMS)


def item_measure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.item_measure_check(items_of(spark, tables_dir), YEAR, "amount", True, TOP_ITEMS)


def item_totals_report_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.item_totals_report(items_of(spark, tables_dir), YEAR, "amount", TOP_ITEMS)


def item_totals_report_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.item_totals_report(items_of(spark, tables_dir), YEAR, "quantity", TOP_ITEMS)


def item_ranking_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.item_ranking_view(items_of(spark, tables_dir), YEAR, "amount", True, TOP_ITEMS)


# Oversight.


def supplier_dependence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oversight.supplier_dependence(awards_of(spark, tables_dir))


def compare_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oversight.compare_periods(awards_of(spark, tables_dir))


def award_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oversight.award_revisions(read_table(spark, f"{tables_dir}/release_updates.parquet"))


def split_purchase_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = oversight.current_releases(read_releases(spark, tables_dir))
    return oversight.split_purchase_runs(flatten.flatten_awards(current))


def unify_party_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oversight.unify_party_names(awards_of(spark, tables_dir))


def suspect_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oversight.suspect_amounts(read_releases(spark, tables_dir))


def process_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oversight.process_durations(read_releases(spark, tables_dir))


def award_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.award_table_history(read_table(spark, f"{tables_dir}/release_updates.parquet"))


def audit_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_releases(read_releases(spark, tables_dir))


# Process search.


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.facet_values(awards_of(spark, tables_dir))


def process_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.process_listing(awards_of(spark, tables_dir), YEAR, buyer=EXAMPLE_BUYER)


def sort_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.sort_processes(process_listing(spark, tables_dir))


def page_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.page_processes(process_listing(spark, tables_dir), 2, 20)


# Filter prototype.


def facet_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prototype.facet_statuses(supplied_of(spark, tables_dir))


def amount_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prototype.amount_bounds(supplied_of(spark, tables_dir))


def filtered_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prototype.filtered_monthly_spend(
        supplied_of(spark, tables_dir), None, CHOSEN_BUYERS, (), CHOSEN_STATUSES
    )


def filtered_top_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prototype.filtered_top_buyers(
        supplied_of(spark, tables_dir), None, CHOSEN_BUYERS, (), CHOSEN_STATUSES, 10
    )


def prototype_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.prototype_view(supplied_of(spark, tables_dir), None, CHOSEN_BUYERS, (), CHOSEN_STATUSES)


# Reference SQL: the same questions restated in DuckDB SQL over the input tables
# registered as views under their own names (releases, ...). Each constant gives
# the rows its job returns, with the same parameters; tests compare the two.

_AMOUNT_TEXT = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _decimal_sql(text: str) -> str:
    trimmed = _AMOUNT_TEXT.format(x=text)
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN try_cast({trimmed} AS DECIMAL(24, 4)) END"
    )


def _with(base: str, body: str) -> str:
    return f"WITH rows AS (\n{base}\n)\n{body}"


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _whole_text_sql(value: str, suffix: str) -> str:
    return (
        f"CASE WHEN {value} IS NULL THEN '-' ELSE "
        f"replace(format('{{:,}}', CAST(round_even({value}, 0) AS HUGEINT)), ',', '.') || '{suffix}' END"
    )


_ALL_RELEASE_ROWS_SQL = f"""{flatten.AWARD_ROWS_SQL}
UNION ALL
SELECT source, release_pos, CAST(NULL AS INTEGER) AS award_pos, CAST(NULL AS INTEGER) AS supplier_pos,
       event_ts, year, tender_id, title, buyer, CAST(NULL AS VARCHAR) AS supplier,
       CAST(0 AS DECIMAL(24, 4)) AS amount, CAST(0 AS DECIMAL(31, 10)) AS amount_m,
       CAST(NULL AS VARCHAR) AS currency, contract_description, submission_details,
       CAST(NULL AS VARCHAR) AS purchase_order, method
FROM ({flatten.RELEASE_HEADER_SQL}) AS header
WHERE coalesce(len(awards), 0) = 0"""

_ITEM_ELEMENTS_SQL = """SELECT source, release_pos, unnest(tender.items) AS item,
       CAST(generate_subscripts(tender.items, 1) - 1 AS INTEGER) AS item_pos
FROM releases"""

FLATTEN_AWARDS_SQL = flatten.AWARD_ROWS_SQL
FLATTEN_ALL_RELEASES_SQL = _ALL_RELEASE_ROWS_SQL
FLATTEN_SUPPLIED_AWARDS_SQL = flatten.SUPPLIED_AWARD_ROWS_SQL
FLATTEN_ITEMS_SQL = flatten.ITEM_ROWS_SQL

CLEAN_ITEM_KEYS_SQL = f"""SELECT source, release_pos, item_pos, item_code, substr(item.description, 1, 80) AS item_description
FROM (
    SELECT *, CASE WHEN item.classification.id IS NOT NULL AND item.classification.id <> ''
                   THEN item.classification.id ELSE item.id END AS item_code
    FROM ({_ITEM_ELEMENTS_SQL})
)
WHERE item_code IS NOT NULL AND item_code <> '' AND item.description IS NOT NULL AND item.description <> ''"""

NORMALIZE_QUANTITIES_SQL = f"""SELECT source, release_pos, item_pos,
       coalesce({_decimal_sql("item.quantity")}, CAST(0 AS DECIMAL(24, 4))) AS quantity
FROM ({_ITEM_ELEMENTS_SQL})"""

NORMALIZE_AMOUNTS_SQL = f"""SELECT source, release_pos, award_pos, amount,
       CAST(amount * 0.000001 AS DECIMAL(31, 10)) AS amount_m, currency
FROM (
    SELECT source, release_pos, award_pos,
           coalesce({_decimal_sql("award.value.amount")}, CAST(0 AS DECIMAL(24, 4))) AS amount,
           award.value.currency AS currency
    FROM (SELECT source, release_pos, unnest(awards) AS award,
                 CAST(generate_subscripts(awards, 1) - 1 AS INTEGER) AS award_pos FROM releases)
)"""

RESOLVE_RELEASE_DATE_SQL = f"SELECT source, release_pos, date_text FROM ({flatten.RELEASE_HEADER_SQL})"
DERIVE_CALENDAR_SQL = f"SELECT source, release_pos, event_ts, year, month FROM ({flatten.RELEASE_HEADER_SQL})"
RECOVER_TENDER_ID_SQL = (
    f"SELECT source, release_pos, tender_id, contract_description FROM ({flatten.RELEASE_HEADER_SQL})"
)
CLASSIFY_METHOD_SQL = _with(
    flatten.AWARD_ROWS_SQL, "SELECT source, release_pos, award_pos, supplier_pos, method FROM rows"
)
LINK_PURCHASE_ORDERS_SQL = _with(
    flatten.AWARD_ROWS_SQL, "SELECT source, release_pos, award_pos, supplier_pos, supplier, purchase_order FROM rows"
)
RELEASE_AWARD_TOTAL_SQL = f"""SELECT source, release_pos,
       CAST(coalesce(list_sum(list_transform(awards, lambda a: CAST(
           coalesce({_decimal_sql("a.value.amount")}, CAST(0 AS DECIMAL(24, 4))) * 0.000001 AS DECIMAL(31, 10)))), 0)
            AS DECIMAL(35, 10)) AS total_m
FROM releases"""

AWARDS_IN_YEAR_SQL = _with(flatten.AWARD_ROWS_SQL, f"SELECT * FROM rows WHERE year = {YEAR}")
ITEMS_IN_YEAR_SQL = _with(flatten.ITEM_ROWS_SQL, f"SELECT * FROM rows WHERE year = {YEAR}")
LAST_N_YEARS_SQL = _with(
    flatten.AWARD_ROWS_SQL,
    "SELECT * FROM rows WHERE (SELECT max(year) FROM rows) IS NULL OR year >= (SELECT max(year) FROM rows) - 2",
)
FILTER_PROCESSES_SQL = _with(
    flatten.AWARD_ROWS_SQL,
    f"SELECT * FROM rows WHERE year = {YEAR} AND buyer = {_quoted([EXAMPLE_BUYER])} AND method = 'CDI'",
)
FILTER_MULTI_SELECT_SQL = _with(
    flatten.SUPPLIED_AWARD_ROWS_SQL,
    f"SELECT * FROM rows WHERE buyer IN ({_quoted(CHOSEN_BUYERS)}) AND award_status IN ({_quoted(CHOSEN_STATUSES)})",
)
FILTER_AMOUNT_RANGE_SQL = _with(
    flatten.SUPPLIED_AWARD_ROWS_SQL, f"SELECT * FROM rows WHERE amount BETWEEN {AMOUNT_RANGE[0]} AND {AMOUNT_RANGE[1]}"
)

LATEST_YEAR_METHOD_SPEND_SQL = _with(
    flatten.AWARD_ROWS_SQL,
    """SELECT year, method, CAST(sum(amount_m) AS DECIMAL(38, 10)) AS total_m
FROM rows WHERE year = (SELECT max(year) FROM rows) GROUP BY year, method""",
)
SPEND_BY_METHOD_SQL = _with(
    flatten.AWARD_ROWS_SQL,
    f"SELECT method, CAST(sum(amount_m) AS DECIMAL(38, 10)) AS total_m FROM rows WHERE year = {YEAR} GROUP BY method",
)
SPEND_BY_METHOD_ALL_METHODS_SQL = _with(
    flatten.AWARD_ROWS_SQL,
    f"""SELECT method, CAST(coalesce(sum(amount_m) FILTER (WHERE year = {YEAR}), 0) AS DECIMAL(38, 10)) AS total_m
FROM rows GROUP BY method""",
)
MONTHLY_SPEND_SQL = _with(
    flatten.AWARD_ROWS_SQL,
    f"""SELECT CAST(month(event_ts) AS INTEGER) AS month, CAST(sum(amount_m) AS DECIMAL(38, 10)) AS total_m
FROM rows WHERE year = {YEAR} GROUP BY month(event_ts)""",
)
METHOD_SHARE_SQL = f"""SELECT method, total_m, CAST(total_m AS DOUBLE) / sum(CAST(total_m AS DOUBLE)) OVER () AS share
FROM ({SPEND_BY_METHOD_SQL}) WHERE total_m > 0"""
DATE_COVERAGE_SQL = _with(
    flatten.AWARD_ROWS_SQL,
    """SELECT CAST(min(event_ts) AS DATE) AS first_date, CAST(max(event_ts) AS DATE) AS last_date
FROM rows HAVING min(event_ts) IS NOT NULL""",
)
AVAILABLE_YEARS_SQL = _with(
    flatten.AWARD_ROWS_SQL,
    """SELECT year, year = max(year) OVER () AS is_default
FROM (SELECT DISTINCT year FROM rows WHERE year IS NOT NULL)""",
)
DATASET_SUMMARY_SQL = _with(flatten.AWARD_ROWS_SQL, "SELECT CAST(count(*) AS BIGINT) AS award_rows FROM rows")


def _top_buyers_sql(where: str, total: str, k: int) -> str:
    return _with(
        flatten.AWARD_ROWS_SQL,
        f"""SELECT CAST(row_number() OVER (ORDER BY total_m DESC, buyer) AS INTEGER) AS rank, buyer, total_m
FROM (SELECT buyer, CAST({total} AS DECIMAL(38, 10)) AS total_m FROM rows
      WHERE buyer IS NOT NULL {where} GROUP BY buyer)
QUALIFY rank <= {k}""",
    )


TOP_BUYERS_YEAR_SQL = _top_buyers_sql(f"AND year = {YEAR}", "sum(amount_m)", 10)
TOP_BUYERS_ALL_TIME_SQL = _top_buyers_sql("", "sum(amount_m)", 20)
TOP_BUYERS_YEAR_ALL_BUYERS_SQL = _top_buyers_sql(
    "", f"coalesce(sum(amount_m) FILTER (WHERE year = {YEAR}), 0)", 10
)
TOP_AWARDS_SQL = _with(
    flatten.AWARD_ROWS_SQL,
    f"""SELECT CAST(row_number() OVER (ORDER BY amount DESC, source NULLS FIRST, release_pos NULLS FIRST,
                                       award_pos NULLS FIRST, supplier_pos NULLS FIRST) AS INTEGER) AS rank,
       event_ts, tender_id, title, buyer, supplier, amount_m
FROM rows WHERE year = {YEAR}
QUALIFY rank <= 30""",
)
METHOD_TOTALS_REPORT_SQL = f"""SELECT method,
       CASE method WHEN 'CDI' THEN 'Contratación Directa (CDI)' WHEN 'LPU' THEN 'Licitación Pública (LPU)'
                   ELSE method END AS label,
       total_m, {_whole_text_sql("total_m", "M")} AS total_text
FROM ({SPEND_BY_METHOD_SQL})"""


def _item_totals_sql(measure: str, total_type: str, by_buyer: bool) -> str:
    keys = "item_code, item_description" + (", buyer" if by_buyer else "")
    where = f"year = {YEAR}" + (" AND buyer IS NOT NULL" if by_buyer else "")
    return _with(
        flatten.ITEM_ROWS_SQL,
        f"SELECT {keys}, CAST(sum({measure}) AS {total_type}) AS total FROM rows WHERE {where} GROUP BY {keys}",
    )


def _top_items_sql(measure: str, total_type: str, by_buyer: bool) -> str:
    keys = "item_code, item_description" + (", buyer" if by_buyer else "")
    return f"""SELECT CAST(row_number() OVER (ORDER BY total DESC, {keys}) AS INTEGER) AS rank, {keys}, total
FROM ({_item_totals_sql(measure, total_type, by_buyer)})
QUALIFY rank <= {TOP_ITEMS}"""


def _breakdown_sql(measure: str, total_type: str) -> str:
    return f"""SELECT t.rank AS item_rank, d.item_code, d.item_description, d.buyer, d.value
FROM (SELECT item_code, item_description, buyer, CAST(sum({measure}) AS {total_type}) AS value
      FROM ({flatten.ITEM_ROWS_SQL}) WHERE year = {YEAR} AND buyer IS NOT NULL
      GROUP BY item_code, item_description, buyer) AS d
JOIN ({_top_items_sql(measure, total_type, False)}) AS t USING (item_code, item_description)"""


def _description_totals_sql(measure: str, total_type: str) -> str:
    return f"""WITH top_keys AS ({_top_items_sql(measure, total_type, False)}),
breakdown AS ({_breakdown_sql(measure, total_type)}),
sums AS (SELECT item_description, sum(value) AS total FROM breakdown GROUP BY item_description),
ranks AS (SELECT item_description, min(top_keys.rank) AS best FROM top_keys GROUP BY item_description)
SELECT CAST(ranks.best AS INTEGER) AS item_rank, ranks.item_description,
       CAST(coalesce(sums.total, 0) AS {total_type}) AS total
FROM ranks LEFT JOIN sums USING (item_description)"""


ITEM_TOTALS_AMOUNT_SQL = _item_totals_sql("amount_m", "DECIMAL(38, 10)", False)
ITEM_TOTALS_QUANTITY_BY_BUYER_SQL = _item_totals_sql("quantity", "DECIMAL(34, 4)", True)
TOP_ITEMS_AMOUNT_SQL = _top_items_sql("amount_m", "DECIMAL(38, 10)", False)
TOP_ITEMS_QUANTITY_SQL = _top_items_sql("quantity", "DECIMAL(34, 4)", False)
TOP_ITEM_BUYERS_AMOUNT_SQL = _top_items_sql("amount_m", "DECIMAL(38, 10)", True)
TOP_ITEM_BUYERS_QUANTITY_SQL = _top_items_sql("quantity", "DECIMAL(34, 4)", True)
TOP_ITEMS_BREAKDOWN_AMOUNT_SQL = _breakdown_sql("amount_m", "DECIMAL(38, 10)")
TOP_ITEMS_BREAKDOWN_QUANTITY_SQL = _breakdown_sql("quantity", "DECIMAL(34, 4)")
ITEM_DESCRIPTION_TOTALS_AMOUNT_SQL = _description_totals_sql("amount_m", "DECIMAL(38, 10)")
ITEM_DESCRIPTION_TOTALS_QUANTITY_SQL = _description_totals_sql("quantity", "DECIMAL(34, 4)")
ITEM_MEASURE_CHECK_SQL = f"""SELECT
    (SELECT count(*) FROM ({flatten.ITEM_ROWS_SQL}) WHERE year = {YEAR}) = 0 AS no_items,
    coalesce((SELECT sum(total) FROM ({TOP_ITEM_BUYERS_AMOUNT_SQL})), 0) = 0 AS top_sum_zero"""
ITEM_TOTALS_REPORT_AMOUNT_SQL = f"""SELECT item_rank, item_description, total, {_whole_text_sql("total", "M")} AS total_text
FROM ({ITEM_DESCRIPTION_TOTALS_AMOUNT_SQL})"""
ITEM_TOTALS_REPORT_QUANTITY_SQL = f"""SELECT item_rank, item_description, total, {_whole_text_sql("total", "")} AS total_text
FROM ({ITEM_DESCRIPTION_TOTALS_QUANTITY_SQL})"""

FACET_VALUES_SQL = _with(
    flatten.AWARD_ROWS_SQL,
    """SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT facet, value FROM (
        SELECT 'buyer' AS facet, buyer AS value FROM rows
        UNION ALL SELECT 'supplier', supplier FROM rows
        UNION ALL SELECT 'method', method FROM rows)
      WHERE value IS NOT NULL)""",
)
PROCESS_LISTING_SQL = _with(
    flatten.AWARD_ROWS_SQL,
    f"""SELECT source, release_pos, award_pos, supplier_pos, event_ts, strftime(event_ts, '%Y-%m-%d') AS date,
       tender_id, title, buyer, supplier, purchase_order,
       CAST(round_even(amount_m, 0) AS DECIMAL(22, 0)) AS amount_m_rounded
FROM rows WHERE year = {YEAR} AND buyer = {_quoted([EXAMPLE_BUYER])}""",
)
SORT_PROCESSES_SQL = f"""SELECT CAST(row_number() OVER (
           ORDER BY amount_m_rounded DESC NULLS LAST, event_ts ASC NULLS LAST, source NULLS FIRST,
                    release_pos NULLS FIRST, award_pos NULLS FIRST, supplier_pos NULLS FIRST) AS BIGINT) AS position,
       *
FROM ({PROCESS_LISTING_SQL})"""
PAGE_PROCESSES_SQL = f"SELECT * FROM ({SORT_PROCESSES_SQL}) WHERE position BETWEEN 41 AND 60"

FACET_STATUSES_SQL = _with(
    flatten.SUPPLIED_AWARD_ROWS_SQL,
    """SELECT award_status, CAST(row_number() OVER (ORDER BY first_seen) AS INTEGER) AS position
FROM (SELECT award_status, min(seen) AS first_seen FROM (
        SELECT award_status, row_number() OVER (ORDER BY source, release_pos, award_pos, supplier_pos) AS seen
        FROM rows) WHERE award_status IS NOT NULL GROUP BY award_status)""",
)
AMOUNT_BOUNDS_SQL = _with(
    flatten.SUPPLIED_AWARD_ROWS_SQL,
    "SELECT CAST(0 AS DECIMAL(24, 4)) AS low, CAST(max(amount) AS DECIMAL(24, 4)) AS high FROM rows",
)
_CHOSEN_ROWS = f"""SELECT * FROM rows
WHERE buyer IN ({_quoted(CHOSEN_BUYERS)}) AND award_status IN ({_quoted(CHOSEN_STATUSES)})
  AND amount BETWEEN 0 AND (SELECT max(amount) FROM rows)"""
FILTERED_MONTHLY_SPEND_SQL = _with(
    flatten.SUPPLIED_AWARD_ROWS_SQL,
    f"""SELECT CAST(month(event_ts) AS INTEGER) AS month, CAST(sum(amount) AS DECIMAL(34, 4)) AS total
FROM ({_CHOSEN_ROWS}) WHERE event_ts IS NOT NULL GROUP BY month(event_ts)""",
)
FILTERED_TOP_BUYERS_SQL = _with(
    flatten.SUPPLIED_AWARD_ROWS_SQL,
    f"""SELECT CAST(row_number() OVER (ORDER BY total DESC, buyer) AS INTEGER) AS rank, buyer, total
FROM (SELECT buyer, CAST(sum(amount) AS DECIMAL(34, 4)) AS total FROM ({_CHOSEN_ROWS})
      WHERE buyer IS NOT NULL GROUP BY buyer)
QUALIFY rank <= 10""",
)

REFERENCE_SQL = {
    "flatten_awards": FLATTEN_AWARDS_SQL,
    "flatten_all_releases": FLATTEN_ALL_RELEASES_SQL,
    "flatten_supplied_awards": FLATTEN_SUPPLIED_AWARDS_SQL,
    "flatten_items": FLATTEN_ITEMS_SQL,
    "clean_item_keys": CLEAN_ITEM_KEYS_SQL,
    "normalize_quantities": NORMALIZE_QUANTITIES_SQL,
    "normalize_amounts": NORMALIZE_AMOUNTS_SQL,
    "resolve_release_date": RESOLVE_RELEASE_DATE_SQL,
    "derive_calendar": DERIVE_CALENDAR_SQL,
    "recover_tender_id": RECOVER_TENDER_ID_SQL,
    "classify_method": CLASSIFY_METHOD_SQL,
    "link_purchase_orders": LINK_PURCHASE_ORDERS_SQL,
    "release_award_total": RELEASE_AWARD_TOTAL_SQL,
    "awards_in_year": AWARDS_IN_YEAR_SQL,
    "items_in_year": ITEMS_IN_YEAR_SQL,
    "last_n_years": LAST_N_YEARS_SQL,
    "filter_processes": FILTER_PROCESSES_SQL,
    "filter_multi_select": FILTER_MULTI_SELECT_SQL,
    "filter_amount_range": FILTER_AMOUNT_RANGE_SQL,
    "latest_year_method_spend": LATEST_YEAR_METHOD_SPEND_SQL,
    "spend_by_method": SPEND_BY_METHOD_SQL,
    "spend_by_method_all_methods": SPEND_BY_METHOD_ALL_METHODS_SQL,
    "monthly_spend": MONTHLY_SPEND_SQL,
    "method_share": METHOD_SHARE_SQL,
    "date_coverage": DATE_COVERAGE_SQL,
    "available_years": AVAILABLE_YEARS_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "top_buyers_year": TOP_BUYERS_YEAR_SQL,
    "top_buyers_all_time": TOP_BUYERS_ALL_TIME_SQL,
    "top_buyers_year_all_buyers": TOP_BUYERS_YEAR_ALL_BUYERS_SQL,
    "top_awards": TOP_AWARDS_SQL,
    "method_totals_report": METHOD_TOTALS_REPORT_SQL,
    "item_totals_amount": ITEM_TOTALS_AMOUNT_SQL,
    "item_totals_quantity_by_buyer": ITEM_TOTALS_QUANTITY_BY_BUYER_SQL,
    "top_items_amount": TOP_ITEMS_AMOUNT_SQL,
    "top_items_quantity": TOP_ITEMS_QUANTITY_SQL,
    "top_item_buyers_amount": TOP_ITEM_BUYERS_AMOUNT_SQL,
    "top_item_buyers_quantity": TOP_ITEM_BUYERS_QUANTITY_SQL,
    "top_items_breakdown_amount": TOP_ITEMS_BREAKDOWN_AMOUNT_SQL,
    "top_items_breakdown_quantity": TOP_ITEMS_BREAKDOWN_QUANTITY_SQL,
    "item_description_totals_amount": ITEM_DESCRIPTION_TOTALS_AMOUNT_SQL,
    "item_description_totals_quantity": ITEM_DESCRIPTION_TOTALS_QUANTITY_SQL,
    "item_measure_check": ITEM_MEASURE_CHECK_SQL,
    "item_totals_report_amount": ITEM_TOTALS_REPORT_AMOUNT_SQL,
    "item_totals_report_quantity": ITEM_TOTALS_REPORT_QUANTITY_SQL,
    "facet_values": FACET_VALUES_SQL,
    "process_listing": PROCESS_LISTING_SQL,
    "sort_processes": SORT_PROCESSES_SQL,
    "page_processes": PAGE_PROCESSES_SQL,
    "facet_statuses": FACET_STATUSES_SQL,
    "amount_bounds": AMOUNT_BOUNDS_SQL,
    "filtered_monthly_spend": FILTERED_MONTHLY_SPEND_SQL,
    "filtered_top_buyers": FILTERED_TOP_BUYERS_SQL,
}


# Shape rules of a release, as JSON paths that must hold an object or an array
# (or be null or absent); leaves may hold anything.
_RELEASE_OBJECT_PATHS = [
    "$.buyer", "$.tender", "$.tender.period", "$.tender.items[*]", "$.tender.items[*].classification",
    "$.awards[*]", "$.awards[*].value", "$.awards[*].suppliers[*]", "$.contracts[*]",
]
_RELEASE_ARRAY_PATHS = ["$.tag", "$.tender.items", "$.awards", "$.awards[*].suppliers", "$.contracts"]


def _release_json_sql(json_text: str) -> str:
    """DuckDB condition: json_text is one JSON object with the shapes of a release."""

    def shaped(path: str, kind: str) -> str:
        if "[*]" in path:
            return (
                f"coalesce(list_bool_and(list_transform(json_extract({json_text}, '{path}'), "
                f"lambda v: json_type(v) IN ('{kind}', 'NULL'))), true)"
            )
        return f"coalesce(json_type({json_text}, '{path}') IN ('{kind}', 'NULL'), true)"

    checks = [shaped(p, "OBJECT") for p in _RELEASE_OBJECT_PATHS] + [shaped(p, "ARRAY") for p in _RELEASE_ARRAY_PATHS]
    return (
        f"coalesce(CASE WHEN json_valid({json_text}) THEN json_type({json_text}) = 'OBJECT' AND "
        + " AND ".join(checks)
        + " END, false)"
    )


_WITHOUT_BOM = "regexp_replace({x}, '^\\x{{FEFF}}', '')"

QUARANTINE_RELEASE_LINES_SQL = f"""SELECT file_name, line_no, timezone('UTC', arrived_at) AS arrived_at, body
FROM release_feed
WHERE NOT {_release_json_sql(_WITHOUT_BOM.format(x="body"))}"""

REJECT_MALFORMED_PACKAGES_SQL = f"""WITH docs AS (
    SELECT uri, {_WITHOUT_BOM.format(x="body")} AS doc FROM packages
),
checked AS (
    SELECT uri, doc,
           coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT'
                         AND coalesce(json_type(doc, '$.releases') IN ('ARRAY', 'NULL'), true) END, false) AS readable
    FROM docs
),
elements AS (
    SELECT uri, unnest(json_extract(doc, '$.releases[*]')) AS element,
           CAST(generate_subscripts(json_extract(doc, '$.releases[*]'), 1) - 1 AS BIGINT) AS release_pos
    FROM checked
    WHERE readable AND json_type(doc, '$.releases') = 'ARRAY'
)
SELECT uri AS source, CAST(NULL AS BIGINT) AS release_pos, 'package' AS kind FROM checked WHERE NOT readable
UNION ALL
SELECT uri AS source, release_pos, 'release' AS kind FROM elements
WHERE NOT {_release_json_sql("element")}"""

REFERENCE_SQL["quarantine_release_lines"] = QUARANTINE_RELEASE_LINES_SQL
REFERENCE_SQL["reject_malformed_packages"] = REJECT_MALFORMED_PACKAGES_SQL
