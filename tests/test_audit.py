"""The audit of package files on dirty releases made up for the test, and against the operators that do the loading."""

from pyspark.sql import functions as F

from compraflow import jobs
from compraflow.operators import audit, flatten
from compraflow.schema import RELEASES_DDL


def _row(source, pos, **fields):
    release = {"source": source, "release_pos": pos, "ocid": None, "id": None, "date": None, "tag": None, "buyer": None, "tender": None, "awards": None, "contracts": None}
    return tuple((release | fields).values())


def _award(award_id, amount):
    return (award_id, None, None, (amount, "ARS"), [])


def _tender(tender_id, items, start=None):
    return (tender_id, "Obra", None, (start,), items)


def _item(code, description):
    return ("", description, "1", (code,))


def test_every_count(spark):
    amounts = ["0", "12.50", None, "  ", "1e400", "abc", "99999999999999999999999"]
    full = _row(
        "a", 0, date="2024-02-01", buyer=(None, "Ministerio"), tender=_tender("10-1-LPU24", [_item("1", "tiza"), _item("", "tiza"), _item("2", None)]),
        awards=[_award("x", a) for a in amounts] + [_award(None, "1")],
        contracts=[("c1", "x", None, None), ("c2", "y", None, None), ("c3", None, None, None), ("c4", "", None, None)],
    )
    rows = [
        full, full, full,
        _row("a", 1),  # nothing at all
        _row("a", 2, date="31/12/2023", buyer=(None, ""), tender=_tender("", [_item("1", "tiza"), _item("", "")]), contracts=[("c", None, None, "Proceso Nº 10-7-CDI23")]),
        _row("b", 0, date="2024-01-01", buyer=(None, "B"), tender=_tender("t", []), awards=[], contracts=[]),
    ]
    got = {r.source: r.asDict() for r in audit.audit_releases(spark.createDataFrame(rows, RELEASES_DDL)).collect()}
    assert got["a"] == {
        "source": "a", "releases": 3, "repeated_rows": 2, "no_date": 1, "bad_date": 1, "no_process_id": 1, "no_buyer": 2,
        "awards": 8, "bad_amounts": 5, "lost_items": 4, "orphan_contracts": 3,
    }
    assert got["b"] == {"source": "b", "releases": 1, "repeated_rows": 0} | dict.fromkeys(audit.COUNTS, 0)


def test_counts_agree_with_the_load(spark, data_dir):
    releases = jobs.read_releases(spark, f"{data_dir}/odd").dropDuplicates(["source", "release_pos"])
    total = audit.audit_releases(releases).agg(*[F.sum(c).alias(c) for c in ["releases", *audit.COUNTS]]).first()
    items = releases.select(F.explode("tender.items")).count()
    assert total.releases == releases.count()
    assert total.lost_items == items - flatten.flatten_items(releases).count()
    assert total.awards == flatten.normalize_amounts(releases).count()
    assert total.no_date == flatten.resolve_release_date(releases).where("date_text is null").count()
    undated = flatten.derive_calendar(releases).where("event_ts is null").count()
    assert total.no_date + total.bad_date == undated
    assert total.no_process_id == flatten.recover_tender_id(releases).where("coalesce(tender_id, '') = ''").count()


def test_wide_release_is_linked_in_seconds(spark):
    n = 10_000
    awards = [(f"a{i}", None, None, ("1", "ARS"), [(f"Proveedor {i}",)]) for i in range(n)]
    contracts = [(f"c{i}", f"a{i}", None, None) for i in reversed(range(n))]
    wide = spark.createDataFrame([_row("s", 0, awards=awards, contracts=contracts)], RELEASES_DDL)
    linked = flatten.link_purchase_orders(wide)
    wrong = linked.where("purchase_order <> concat('c', award_pos) or purchase_order is null")
    assert linked.count() == n and wrong.count() == 0
