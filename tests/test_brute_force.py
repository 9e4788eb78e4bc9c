"""Release validity and package rejection against a plain-Python classification of the same tables."""

import json
import os

import pytest

from compraflow.sources import lines, packages

TEXT, ANY = "text", "any"
RELEASE_SHAPE = {
    "ocid": TEXT, "id": TEXT, "date": TEXT, "tag": [TEXT],
    "buyer": {"id": TEXT, "name": TEXT},
    "tender": {
        "id": TEXT, "title": TEXT, "submissionMethodDetails": TEXT, "period": {"startDate": TEXT},
        "items": [{"id": TEXT, "description": TEXT, "quantity": ANY, "classification": {"id": TEXT}}],
    },
    "awards": [{
        "id": TEXT, "date": TEXT, "status": TEXT, "value": {"amount": ANY, "currency": TEXT},
        "suppliers": [{"name": TEXT}],
    }],
    "contracts": [{"id": TEXT, "awardID": TEXT, "dateSigned": TEXT, "description": TEXT}],
}


def fits(value, shape) -> bool:
    if value is None or shape in (TEXT, ANY):
        return True
    if isinstance(shape, dict):
        return isinstance(value, dict) and all(fits(value.get(k), s) for k, s in shape.items())
    return isinstance(value, list) and all(fits(v, shape[0]) for v in value)


def valid_release_text(text: str) -> bool:
    try:
        value = json.loads(text.removeprefix("\ufeff"))
    except (ValueError, TypeError):
        return False
    return isinstance(value, dict) and fits(value, RELEASE_SHAPE)


def _order(rejection):
    return rejection[0], -1 if rejection[1] is None else rejection[1]


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_feed_lines_split_as_plain_python_does(spark, tables_dir):
    feed = spark.read.parquet(f"{tables_dir}/release_feed.parquet")
    expected = sorted((r.file_name, r.line_no, r.arrived_at) for r in feed.collect() if not valid_release_text(r.body))
    got = sorted((r.file_name, r.line_no, r.arrived_at) for r in lines.quarantine_release_lines(feed).collect())
    assert got == expected


def test_package_rejections_as_plain_python_finds_them(spark, tables_dir):
    frame = spark.read.parquet(f"{tables_dir}/packages.parquet")
    expected, accepted = [], []
    for row in frame.collect():
        try:
            document = json.loads(row.body.removeprefix("\ufeff"))
        except ValueError:
            document = None
        releases = document.get("releases") if isinstance(document, dict) else None
        if not isinstance(document, dict) or not (releases is None or isinstance(releases, list)):
            expected.append((row.uri, None, "package"))
            continue
        for position, element in enumerate(releases or []):
            ok = isinstance(element, dict) and fits(element, RELEASE_SHAPE)
            (accepted if ok else expected).append((row.uri, position) if ok else (row.uri, position, "release"))
    got = [(r.source, r.release_pos, r.kind) for r in packages.reject_malformed_packages(frame).collect()]
    assert sorted(got, key=_order) == sorted(expected, key=_order)
    scanned = sorted((r.source, r.release_pos) for r in packages.scan_packages(frame).collect())
    assert scanned == sorted(accepted)
