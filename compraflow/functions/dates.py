"""Date choice and lenient, local-time parsing of release dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by T or a space and HH:mm[:ss[.f{1,6}]],
# optionally followed by Z or an offset +HH:MM / -HH:MM.
ISO_LOCAL_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
_ZONE_SUFFIX = r"(?:Z|[+-][0-9]{2}:[0-9]{2})\z"


def first_non_empty(*texts: Column) -> Column:
    """The first argument that is neither null nor the empty string."""
    return F.coalesce(*[F.nullif(t, F.lit("")) for t in texts])


def release_date_text() -> Column:
    """The one date text that stands for a whole release.

    Candidates in order: tender.period.startDate, the date of the first award, the
    dateSigned of the first contract, the release's own date. The choice is made
    before parsing, so an unparseable first choice does not fall back.
    """
    return first_non_empty(
        F.col("tender.period.startDate"),
        F.get(F.col("awards"), 0).getField("date"),
        F.get(F.col("contracts"), 0).getField("dateSigned"),
        F.col("date"),
    )


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO date or date-time as a TIMESTAMP_NTZ in the local time written.

    An offset or Z is dropped, never applied: 2023-12-31T22:30:00-03:00 stays on
    31 December. Every value is parsed on its own, so mixed offsets are fine.
    Anything else, impossible dates included, gives null.
    """
    local = F.regexp_replace(text, _ZONE_SUFFIX, "")
    valid = text.rlike(ISO_LOCAL_DATE_TIME) & (F.substring(text, 1, 4) != F.lit("0000"))
    return F.when(valid, local.try_cast("timestamp_ntz"))
