"""Whole-number text of report totals and method labels."""

from decimal import Decimal

from pyspark.sql import functions as F

from compraflow.functions.text import method_label, whole_number_text


def test_whole_number_text(spark):
    values = ["54137.6", "-1234.5", "2.5", "3.5", "-0.4", "1234567.5", "0", None, "123456789012345678901234567.5"]
    frame = spark.createDataFrame([(Decimal(v) if v else None,) for v in values], "total DECIMAL(38,10)")
    got = [r.text for r in frame.select(whole_number_text(F.col("total"), "M").alias("text")).collect()]
    assert got == ["54.138M", "-1.234M", "2M", "4M", "0M", "1.234.568M", "0M", "-", "123.456.789.012.345.678.901.234.568M"]
    plain = frame.select(whole_number_text(F.col("total")).alias("text")).first().text
    assert plain == "54.138"


def test_method_labels(spark):
    frame = spark.createDataFrame([("CDI",), ("LPU",), ("AM",), ("Otro",)], "method STRING")
    got = [r.label for r in frame.select(method_label(F.col("method")).alias("label")).collect()]
    assert got == ["Contratación Directa (CDI)", "Licitación Pública (LPU)", "AM", "Otro"]


def test_date_forms(spark):
    from datetime import datetime

    from compraflow.functions.dates import parse_local_timestamp

    cases = {
        "2024-05-01": datetime(2024, 5, 1),
        "2024-05-01T10:30": datetime(2024, 5, 1, 10, 30),
        "2024-05-01 10:30:15.5": datetime(2024, 5, 1, 10, 30, 15, 500000),
        "2024-05-01T23:59:59.123456+05:30": datetime(2024, 5, 1, 23, 59, 59, 123456),
        "2024-05-01T10:30:00Z": datetime(2024, 5, 1, 10, 30),
        "2024-05-01T24:00:00": None,
        "2024-05-01T10:30:00.1234567": None,
        "2024-05-01t10:30": None,
        " 2024-05-01": None,
        "2024-05-01Z": None,
        "01/05/2024": None,
        "2024-13-01": None,
        "0000-00-00": None,
        "": None,
    }
    frame = spark.createDataFrame([(k,) for k in cases], "text STRING")
    got = {r.text: r.ts for r in frame.select("text", parse_local_timestamp(F.col("text")).alias("ts")).collect()}
    assert got == cases


def test_amount_texts(spark):
    from compraflow.functions.numbers import decimal_or_zero, parse_decimal

    cases = {
        "2500000": Decimal("2500000"), "2.5E6": Decimal("2500000"), " 1500.50 ": Decimal("1500.5"),
        "-250000": Decimal("-250000"), "+3": Decimal("3"), ".5": Decimal("0.5"), "5.": Decimal("5"),
        "0.00005": Decimal("0.0001"), "-0.00005": Decimal("-0.0001"),
        "9999999999999999999.9": Decimal("9999999999999999999.9"),
        "1e20": None, "1e400": None, "1.234.567,00": None, "1,5": None, "10 u": None, "N/D": None,
        "abc": None, "NaN": None, "Infinity": None, "": None, " ": None,
    }
    frame = spark.createDataFrame([(k,) for k in cases] + [(None,)], "text STRING")
    rows = frame.select("text", parse_decimal(F.col("text")).alias("v"), decimal_or_zero(F.col("text")).alias("z"))
    got = {r.text: (r.v, r.z) for r in rows.collect()}
    assert {k: v for k, (v, _) in got.items() if k is not None} == cases
    assert all(z == (v if v is not None else 0) for v, z in got.values())
    assert got[None] == (None, Decimal("0"))


def test_method_rules(spark):
    from compraflow.functions.text import method_code, method_text, procurement_method

    # process ids and texts made up for the test
    cases = [
        ("10-1-LPU24", None, None, None, "LPU"),
        ("10-1-LICI24", None, None, None, "LICI"),
        ("10-1-cdi24", "Contratación Directa", None, None, "CDI"),
        ("10-1-ABCDE24", None, None, None, "Otro"),
        ("10-1-CDI24 ", "licitación pública", None, None, "LPU"),
        ("10-1-CDI", None, None, None, "Otro"),
        ("", "Contratacion", "Directa", None, "CDI"),
        (None, "LICITACION PUBLICA", None, None, "LPU"),
        (None, "licitación publica", None, None, "Otro"),
        (None, "Contratación  Directa", None, None, "Otro"),
        (None, None, None, "Orden de contratación-directa", "CDI"),
        (None, "", "", "", "Otro"),
    ]
    frame = spark.createDataFrame([c[:4] for c in cases], "tid STRING, title STRING, details STRING, description STRING")
    staged = frame.select(
        method_code(F.col("tid")).alias("code"),
        method_text(F.col("title"), F.col("details"), F.col("description")).alias("text"),
    )
    got = [r.m for r in staged.select(procurement_method(F.col("code"), F.col("text")).alias("m")).collect()]
    assert got == [c[4] for c in cases]


def test_process_id_recovery(spark):
    from compraflow.functions.text import recovered_process_id

    # descriptions made up for the test; the second uses a degree sign, not the ordinal
    cases = [
        (None, "Orden del Proceso Nº 20-7-CDI23", "20-7-CDI23"),
        (None, "Orden del Proceso N° 20-7-CDI23", None),
        ("", "orden del proceso nº 20-7-CDI23", ""),
        ("", None, ""),
        ("10-1-LPU24", "Proceso Nº 20-7-CDI23", "10-1-LPU24"),
    ]
    frame = spark.createDataFrame(
        [(tid, [{"description": d}]) for tid, d, _ in cases],
        "tid STRING, contracts ARRAY<STRUCT<description: STRING>>",
    )
    tender_id, description = recovered_process_id(F.col("tid"), F.col("contracts"))
    got = frame.select(tender_id.alias("t"), description.alias("d")).collect()
    assert [r.t for r in got] == [c[2] for c in cases]
    assert [r.d for r in got] == [cases[0][1], cases[1][1], cases[2][1], "", None]
