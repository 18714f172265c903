"""Column expressions for parsing, converting and formatting dates and timestamps.

Timestamps are TIMESTAMP_NTZ values in UTC. Nothing here depends on the session time zone or locale.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    dayofmonth,
    expr,
    floor,
    get,
    lit,
    make_date,
    substring,
    substring_index,
    translate,
    unix_date,
    weekday,
    when,
)

from fairweather.functions.numeric import Bounds

# Month and weekday names used in published output.
MONTHS = "January February March April May June July August September October November December".split()
MONTHS_SHORT = [name[:3] for name in MONTHS]
FRENCH_MONTHS = "Janvier Février Mars Avril Mai Juin Juillet Août Septembre Octobre Novembre Décembre".split()
FRENCH_MONTHS_SHORT = "Jan Fév Mar Avr Mai Jun Jul Aoû Sep Oct Nov Déc".split()
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# Three-month seasons, starting in March. The same mapping is used for both hemispheres.
SEASONS = ("Printemps", "Été", "Automne", "Hiver")

# Valid epoch seconds, covering the years 1677 to 2262. Larger values are milli- or microseconds sent by mistake.
EPOCH_SECONDS_BOUNDS = Bounds(-9_223_372_036, 9_223_372_036)

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _name_at_position(names: Sequence[str], position: Column) -> Column:
    return get(lit([None, *names]), position)


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for anything else."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def is_valid_month(month: Column) -> Column:
    """Check whether ``month`` is between 1 and 12."""
    return month.between(1, 12)


def month_name(month: Column, names: Sequence[str] = MONTHS) -> Column:
    """Return the name of month 1 to 12, or null for any other number."""
    return _name_at_position(names, month)


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null unless the year is 1 to 9999 and the month is 1 to 12."""
    return when(
        year.between(1, 9999) & is_valid_month(month), make_date(year, month, lit(1))
    )


def day_name(day: Column) -> Column:
    """Return the full English weekday name."""
    return _name_at_position(WEEKDAYS, weekday(day) + 1)


def season(month: Column) -> Column:
    """Return the season of month 1 to 12, or null for any other number."""
    return _name_at_position(
        [SEASONS[(month_number - 3) % 12 // 3] for month_number in range(1, 13)], month
    )


def season_order(season_name: Column) -> Column:
    """Return a season's sort order for charts, from spring (1) to winter (4)."""
    return array_position(lit(list(SEASONS)), season_name).cast("int")


def date_key(day: Column) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside ``EPOCH_SECONDS_BOUNDS``."""
    return when(
        EPOCH_SECONDS_BOUNDS.contains(seconds),
        expr(_EPOCH_SQL) + seconds * expr("INTERVAL '1' SECOND"),
    )


def _seconds_since_epoch(moment: Column) -> Column:
    return (moment - expr(_EPOCH_SQL)).cast("decimal(18,6)")


def to_epoch(moment: Column) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return floor(_seconds_since_epoch(moment)).cast("bigint")


def to_epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return (_seconds_since_epoch(moment) * 1_000_000).cast("bigint")


def date_to_millis(day: Column) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return unix_date(day).cast("bigint") * 86_400_000


def time_of_day(moment: Column) -> Column:
    """Format a timestamp as HH:mm:ss, truncating fractional seconds."""
    # date_format would convert through the session time zone and shift times that fall in a DST gap.
    return substring(substring_index(moment.cast("string"), " ", -1), 1, 8)


def compact_stamp(moment: Column) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss for use in file names."""
    return translate(substring_index(moment.cast("string"), ".", 1), " -:", "_")


def day_length(sunrise: Column, sunset: Column) -> Column:
    """Return the signed hours from sunrise to sunset (both in epoch seconds), or null if either is out of range."""
    in_range = EPOCH_SECONDS_BOUNDS.contains(sunrise) & EPOCH_SECONDS_BOUNDS.contains(
        sunset
    )
    return when(in_range, (sunset - sunrise) / 3_600)
