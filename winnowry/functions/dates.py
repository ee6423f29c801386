"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from winnowry.functions.numbers import floor_div

_MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    days = floor_div(F.unix_micros(timestamp), _MICROSECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))
