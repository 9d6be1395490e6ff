"""Calendar attributes and date arithmetic for ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``unix_timestamp`` are avoided because they convert through the session time
zone and shift timestamps that fall in a daylight saving time gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    element_at,
    floor,
    format_string,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    trunc,
    weekday,
    when,
    year,
)

from starmill.functions import ColumnOrName, as_column

# Month names for the date dimension, in Brazilian Portuguese.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
SATURDAY = 5


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def date_key(timestamp: ColumnOrName) -> Column:
    """Convert a date or timestamp to a yyyymmdd integer key."""
    date = date_of(timestamp)
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a yyyymmdd integer key to a date, or null if it is not a valid date in the years 1 to 9999."""
    key = as_column(key)
    iso_date = format_string(
        "%04d-%02d-%02d", floor(key / 10000), floor(key / 100) % 100, key % 100
    )
    return when(key.between(1_01_01, 9999_12_31), iso_date.try_cast("date"))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(date_of(timestamp), "month")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return an index that increases by one with each calendar month."""
    date = date_of(timestamp)
    return year(date) * 12 + month(date)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return date_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, rounded down."""
    return floor((as_column(end) - as_column(start)).cast("decimal(20,6)")).cast("long")


def time_slot(timestamp: ColumnOrName, window_seconds: int) -> Column:
    """Return the index of the tumbling window that contains a ``timestamp_ntz``."""
    return floor(
        seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)
        / window_seconds
    )


def month_name(date: ColumnOrName) -> Column:
    """Return the month name in Portuguese."""
    return element_at(lit(list(MONTH_NAMES)), month(date))


def weekend_flag(date: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(date) >= SATURDAY).cast("int")


def calendar_attributes(date: ColumnOrName) -> dict[str, Column]:
    """Derive the date dimension columns from a date."""
    return {
        "date_key": date_key(date),
        "full_date": as_column(date),
        "day": dayofmonth(date),
        "month": month(date),
        "month_name": month_name(date),
        "quarter": quarter(date),
        "year": year(date),
        "is_weekend": weekend_flag(date),
    }
