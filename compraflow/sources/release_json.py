"""Reading one release from JSON text, with a validity flag instead of an exception.

A text is a valid release when, after an optional byte-order mark, it is exactly
one JSON object (nothing but white space after it) whose fields have the shapes
of a release: tender, buyer and the structs inside are objects or null, awards,
contracts, items, suppliers and tag are arrays or null. A text tender, a text
buyer or an object where awards should be an array makes the release invalid;
a null tender does not.

Values are read with from_json, keeping amounts and quantities as VARIANT until
they are turned into text, so a JSON number keeps every digit it was written
with. The whole check is built-in expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from compraflow.schema import RELEASE_BODY_DDL, RELEASE_BODY_FIELDS, RELEASE_JSON_DDL

_BYTE_ORDER_MARK = "^\\x{FEFF}"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}


def strip_byte_order_mark(text: Column) -> Column:
    return F.regexp_replace(text, _BYTE_ORDER_MARK, "")


def single_json_object(text: Column) -> Column:
    """True when text is exactly one well-formed JSON object, white space aside.

    Wrapping the text in brackets and counting array elements makes the parser
    read the whole text, so truncation, text after the object and a second
    object are all caught. Text that closes the bracket itself is caught by wrapping
    it in an object as well, since no text can close both.
    """
    one_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    one_value = F.size(F.json_object_keys(F.concat(F.lit('{"r":'), text, F.lit("}")))) == 1
    return text.rlike(r"^\s*\{") & one_element & one_value


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let a repeated key in an object take its last value, as JSON parsers do, instead of failing the text."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_release(df: DataFrame, text: Column, well_formed: bool = False) -> DataFrame:
    """df with two more columns: _valid (never null) and _release (every leaf as text).

    _release is meaningful only where _valid is true. The JSON text is parsed
    once per row; the two steps keep the parse from being repeated per use.
    Pass well_formed=True when the text is known to be one well-formed JSON value
    (for example to_json of a VARIANT); only its being an object is then checked.
    """
    keep_last_of_repeated_keys(df.sparkSession)
    cleaned = text if well_formed else strip_byte_order_mark(text)
    whole = cleaned.startswith("{") if well_formed else single_json_object(cleaned)
    # As a VARIANT an object has each key once, so the shape of a value that a later one replaces does not count.
    settled = cleaned if well_formed else F.to_json(F.try_parse_json(cleaned))
    parsed = df.select(
        "*",
        F.from_json(settled, RELEASE_JSON_DDL, JSON_OPTIONS).alias("_parsed"),
        whole.alias("_single"),
    )
    body = F.col("_parsed")
    valid = F.coalesce(
        F.col("_single") & body.isNotNull() & body.getField("_corrupt").isNull(), F.lit(False)
    )
    release = body.dropFields("_corrupt").cast(f"struct<{RELEASE_BODY_DDL}>")
    return parsed.select(*[F.col(c) for c in df.columns], valid.alias("_valid"), release.alias("_release"))


def release_columns(release: Column) -> list[Column]:
    """The top-level release fields of a parsed release struct, as columns."""
    return [release.getField(name).alias(name) for name in RELEASE_BODY_FIELDS]

