"""Schemas of the release input and of the two analytical tables.

A release is read with every leaf as text, so a dirty number or date costs one
value rather than the whole record. The award and item tables have one fixed
schema whether they are empty or not.
"""

from __future__ import annotations

# Row key of a release: the file it was read from and its position in that file.
RELEASE_KEY = ["source", "release_pos"]

# Nested release fields, every leaf as text. Used for typed reads of parsed releases.
RELEASE_BODY_DDL = (
    "ocid STRING, id STRING, date STRING, tag ARRAY<STRING>, "
    "buyer STRUCT<id: STRING, name: STRING>, "
    "tender STRUCT<id: STRING, title: STRING, submissionMethodDetails: STRING, "
    "period: STRUCT<startDate: STRING>, "
    "items: ARRAY<STRUCT<id: STRING, description: STRING, quantity: STRING, "
    "classification: STRUCT<id: STRING>>>>, "
    "awards ARRAY<STRUCT<id: STRING, date: STRING, status: STRING, "
    "value: STRUCT<amount: STRING, currency: STRING>, suppliers: ARRAY<STRUCT<name: STRING>>>>, "
    "contracts ARRAY<STRUCT<id: STRING, awardID: STRING, dateSigned: STRING, description: STRING>>"
)

# The same shape as read from JSON text. Amounts and quantities are kept as VARIANT
# so that a JSON number keeps every digit it was written with; they are turned into
# text afterwards. `_corrupt` receives records whose shape does not fit.
RELEASE_JSON_DDL = (
    "ocid STRING, id STRING, date STRING, tag ARRAY<STRING>, "
    "buyer STRUCT<id: STRING, name: STRING>, "
    "tender STRUCT<id: STRING, title: STRING, submissionMethodDetails: STRING, "
    "period: STRUCT<startDate: STRING>, "
    "items: ARRAY<STRUCT<id: STRING, description: STRING, quantity: VARIANT, "
    "classification: STRUCT<id: STRING>>>>, "
    "awards ARRAY<STRUCT<id: STRING, date: STRING, status: STRING, "
    "value: STRUCT<amount: VARIANT, currency: STRING>, suppliers: ARRAY<STRUCT<name: STRING>>>>, "
    "contracts ARRAY<STRUCT<id: STRING, awardID: STRING, dateSigned: STRING, description: STRING>>, "
    "_corrupt STRING"
)

RELEASE_BODY_FIELDS = ["ocid", "id", "date", "tag", "buyer", "tender", "awards", "contracts"]

RELEASES_DDL = "source STRING, release_pos BIGINT, " + RELEASE_BODY_DDL


def _ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in fields)


AWARD_FIELDS = [
    ("source", "STRING"), ("release_pos", "BIGINT"), ("award_pos", "INT"), ("supplier_pos", "INT"),
    ("event_ts", "TIMESTAMP_NTZ"), ("year", "INT"), ("tender_id", "STRING"), ("title", "STRING"),
    ("buyer", "STRING"), ("supplier", "STRING"), ("amount", "DECIMAL(24,4)"),
    ("amount_m", "DECIMAL(31,10)"), ("currency", "STRING"), ("contract_description", "STRING"),
    ("submission_details", "STRING"), ("purchase_order", "STRING"), ("method", "STRING"),
]

SUPPLIED_AWARD_FIELDS = [
    ("source", "STRING"), ("release_pos", "BIGINT"), ("award_pos", "INT"), ("supplier_pos", "INT"),
    ("event_ts", "TIMESTAMP_NTZ"), ("year", "INT"), ("tender_id", "STRING"), ("title", "STRING"),
    ("buyer", "STRING"), ("supplier", "STRING"), ("amount", "DECIMAL(24,4)"),
    ("currency", "STRING"), ("award_status", "STRING"),
]

ITEM_FIELDS = [
    ("source", "STRING"), ("release_pos", "BIGINT"), ("item_pos", "INT"), ("year", "INT"),
    ("item_code", "STRING"), ("item_description", "STRING"), ("buyer", "STRING"),
    ("amount_m", "DECIMAL(35,10)"), ("quantity", "DECIMAL(24,4)"),
]

FEED_FIELDS = [("file_name", "STRING"), ("line_no", "BIGINT"), ("arrived_at", "TIMESTAMP"), ("body", "STRING")]

QUARANTINE_FIELDS = [("source", "STRING"), ("release_pos", "BIGINT"), ("kind", "STRING")]

AWARDS_DDL = _ddl(AWARD_FIELDS)
SUPPLIED_AWARDS_DDL = _ddl(SUPPLIED_AWARD_FIELDS)
ITEMS_DDL = _ddl(ITEM_FIELDS)
FEED_DDL = _ddl(FEED_FIELDS)
QUARANTINE_DDL = _ddl(QUARANTINE_FIELDS)

AWARD_COLUMNS = [name for name, _ in AWARD_FIELDS]
SUPPLIED_AWARD_COLUMNS = [name for name, _ in SUPPLIED_AWARD_FIELDS]
ITEM_COLUMNS = [name for name, _ in ITEM_FIELDS]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]
