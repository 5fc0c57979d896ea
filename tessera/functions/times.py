"""Column expressions over times given as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_DATE = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"
ANY_YEAR = r"^\s*[0-9]{4}"


def instant(text: Column, partial: bool = False) -> Column:
    """The UTC instant that ISO 8601 text names, NULL if it names none.

    Text must begin with a whole date, or only with a year if ``partial``; it then means the first
    instant of its period.  A bare time of day is no instant.
    """
    return F.when(text.rlike(ANY_YEAR if partial else FULL_DATE), text.try_cast("timestamp"))
