"""Text rules: process id recovery, procurement method, report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A process id named in a contract description, e.g. "Orden del Proceso Nº 20-7-CDI23".
# The º is U+00BA (masculine ordinal), not a degree sign; matching is case-sensitive.
PROCESS_ID_IN_DESCRIPTION = r"Proceso Nº ([0-9\-]+-[A-Z]+\p{Nd}+)"

# Method code at the end of a process id: a hyphen, 2 to 4 capitals, digits, end of text.
METHOD_SUFFIX = r"-([A-Z]{2,4})\p{Nd}+\z"

# Lower-case phrases that name a direct award (CDI) or a public tender (LPU), tried
# in this order. Only these exact spellings count; accents are not stripped.
DIRECT_AWARD_PHRASES = ["contratación directa", "contratacion directa", "contratación-directa"]
PUBLIC_TENDER_PHRASES = [
    "licitación pública",
    "licitacion publica",
    "licitacion pública",
    "licitacion-publica",
    "licitación-publica",
]
OTHER_METHOD = "Otro"

# Readable labels of the two named methods; any other code is shown as it is.
METHOD_LABELS = {
    "CDI": "Contratación Directa (CDI)",
    "LPU": "Licitación Pública (LPU)",
}


def is_blank(text: Column) -> Column:
    """True when the text is null or the empty string."""
    return text.isNull() | (text == F.lit(""))


def recovery_description(tender_id: Column, contracts: Column) -> Column:
    """The text a missing process id is recovered from.

    When the tender id is null or empty and the release has contracts, this is
    the first contract's description, or '' when it has none; otherwise null.
    """
    recovering = is_blank(tender_id) & (F.size(contracts) > 0)
    return F.when(recovering, F.coalesce(F.get(contracts, 0).getField("description"), F.lit("")))


def recovered_id(tender_id: Column, description: Column) -> Column:
    """The process id named in the recovery description, else the tender id as it is."""
    found = F.nullif(F.regexp_extract(description, PROCESS_ID_IN_DESCRIPTION, 1), F.lit(""))
    return F.coalesce(found, tender_id)


def recovered_process_id(tender_id: Column, contracts: Column) -> tuple[Column, Column]:
    """(process id, contract description) of a release in one step; see the two functions above."""
    description = recovery_description(tender_id, contracts)
    return recovered_id(tender_id, description), description


def method_text(title: Column, submission_details: Column, contract_description: Column) -> Column:
    """The non-empty texts of a process, lower-cased and joined by single spaces."""
    texts = [F.when(~is_blank(t), F.lower(t)) for t in (title, submission_details, contract_description)]
    return F.concat_ws(" ", *texts)


def method_code(tender_id: Column) -> Column:
    """The method code at the end of a process id, or null when there is none."""
    return F.when(~is_blank(tender_id), F.nullif(F.regexp_extract(tender_id, METHOD_SUFFIX, 1), F.lit("")))


def procurement_method(code: Column, text: Column) -> Column:
    """Procurement method of a process from its id code and its joined texts.

    The code suffix of the process id wins (any 2 to 4 capitals). Otherwise the
    text is searched for the direct-award phrases, then the public-tender
    phrases; else 'Otro'. Pass method_code(...) and method_text(...) as columns.
    """

    def mentions(phrases: list[str]) -> Column:
        condition = F.lit(False)
        for phrase in phrases:
            condition = condition | text.contains(phrase)
        return condition

    return (
        F.when(code.isNotNull(), code)
        .when(mentions(DIRECT_AWARD_PHRASES), F.lit("CDI"))
        .when(mentions(PUBLIC_TENDER_PHRASES), F.lit("LPU"))
        .otherwise(F.lit(OTHER_METHOD))
    )


def method_label(method: Column) -> Column:
    """Readable label of a method code; codes without a label stay as they are."""
    (first_code, first_text), *others = METHOD_LABELS.items()
    label = F.when(method == first_code, F.lit(first_text))
    for code, text in others:
        label = label.when(method == code, F.lit(text))
    return label.otherwise(method)


def whole_number_text(value: Column, suffix: str = "") -> Column:
    """A number rounded half to even and written with '.' between thousands.

    A minus sign appears only when the rounded value is negative; null gives '-'.
    54137.6 gives '54.138' followed by the suffix.
    """
    rounded = F.bround(value, 0).cast("decimal(38,0)")
    digits = F.translate(F.format_number(rounded, 0), ",", ".")
    return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(digits, F.lit(suffix)))
