"""Column expressions for sale dates and timestamps.

Tills record wall-clock time without a time zone. These expressions never use the session time
zone, so results are unaffected by daylight saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    hour,
    make_dt_interval,
    minute,
    second,
    unix_date,
    when,
)

from tillroll.functions.columns import ColumnOrName, as_column


def sale_date() -> Column:
    """Parse the sale date; null unless it is a valid date from 1900 to 2099 in ASCII digits."""
    return when(_has_date(), _date_text().try_cast("date"))


def sale_time() -> Column:
    """Parse the sale timestamp as `timestamp_ntz`; null unless all six fields are valid."""
    has_valid_time = (
        _is_number_in_range("sale_hour", 0, 23)
        & _is_number_in_range("sale_minute", 0, 59)
        & _is_number_in_range("sale_second", 0, 59)
    )
    time_text = concat_ws(":", "sale_hour", "sale_minute", "sale_second")
    timestamp_text = concat_ws(" ", _date_text(), time_text)
    return when(_has_date() & has_valid_time, timestamp_text.try_cast("timestamp_ntz"))


def month_of_year() -> Column:
    """Return `sale_month` as an integer from 1 to 12, or null. Other fields are not validated."""
    return when(
        _is_number_in_range("sale_month", 1, 12), col("sale_month").try_cast("int")
    )


def hour_of_day() -> Column:
    """Return `sale_hour` as an integer from 0 to 23, or null. The date is not validated."""
    return when(
        _is_number_in_range("sale_hour", 0, 23), col("sale_hour").try_cast("int")
    )


def start_of_hour(time: ColumnOrName) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(time))


def seconds_since_epoch(time: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` to whole wall-clock seconds since 1970-01-01."""
    days = unix_date(as_column(time).cast("date")).cast("bigint")
    return ((days * 24 + hour(time)) * 60 + minute(time)) * 60 + second(time)


def _has_date() -> Column:
    return (
        _is_number_in_range("sale_year", 1900, 2099)
        & _is_number_in_range("sale_month", 1, 12)
        & _is_number_in_range("sale_day", 1, 31)
    )


def _date_text() -> Column:
    return concat_ws("-", "sale_year", "sale_month", "sale_day")


def _is_number_in_range(field: str, low: int, high: int) -> Column:
    """Check that a field is a number in the inclusive range, optionally zero-padded to two digits.

    An `IN` lookup over the few valid strings is faster than a regex match.
    """
    numbers = range(low, high + 1)
    valid_literals = sorted(
        {f"'{n}'" for n in numbers} | {f"'{n:02}'" for n in numbers}
    )
    return expr(f"{field} IN ({', '.join(valid_literals)})")
