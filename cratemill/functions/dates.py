"""Parsing of release dates, which the API returns with year, month or day precision."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date range of a 64-bit nanosecond timestamp. Dates outside it are placeholders such as "0000"
# or "9999", and would break downstream readers of the catalog that use such timestamps.
MIN_RELEASE_DATE = date(1677, 9, 22)
MAX_RELEASE_DATE = date(2262, 4, 11)

_DATE_PATTERN = r"\A[0-9]{4}(-[0-9]{2}){0,2}\z"


def parse_release_date(text: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``, defaulting a missing month or day to 1.

    Returns null for other formats, invalid dates and dates outside the supported range.
    """
    day = text.try_cast("date")
    return F.when(
        text.rlike(_DATE_PATTERN) & day.between(MIN_RELEASE_DATE, MAX_RELEASE_DATE), day
    )
