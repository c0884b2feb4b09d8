"""UTC time arithmetic that does not depend on the session time zone.

Hours and dates are derived from the instant's microseconds since the epoch,
so a job gives the same buckets whatever `spark.sql.session.timeZone` is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Wire format of a message timestamp: date, 'T', time, an optional fraction of
# 1 to 6 digits and an optional zone (Z or +HH:MM / -HH:MM).
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?\z"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_micros(ts, unit: int) -> Column:
    us = F.unix_micros(_col(ts))
    return us - F.pmod(us, F.lit(unit))


def utc_hour_start(ts) -> Column:
    """Start of the UTC clock hour holding `ts` (start inclusive, end exclusive)."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def utc_date(ts) -> Column:
    """UTC calendar date of `ts`."""
    days = (_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def lag_seconds(later, earlier) -> Column:
    """`later - earlier` in seconds with microsecond precision; may be negative."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def parse_iso_instant(text) -> Column:
    """Strictly parse wire timestamp text to an instant, or NULL.

    Accepts only YYYY-MM-DDTHH:MM:SS with an optional 1-6 digit fraction and an
    optional zone; text without a zone is UTC. Impossible dates and times
    (month 13, February 30, hour 24) give NULL. The zone is subtracted here,
    since Spark's parser takes none beyond 18 hours.
    """
    t = _col(text)
    local = F.try_to_timestamp(F.concat(F.regexp_replace(t, _ZONE_SUFFIX, ""), F.lit("Z")), F.lit(_PARSE_FORMAT))
    hours, minutes = t.substr(-5, 2).try_cast("long"), t.substr(-2, 2).try_cast("long")
    ahead = (hours * 60 + minutes) * 60 * MICROS_PER_SECOND
    sign = t.substr(-6, 1)
    micros = F.unix_micros(local) - F.when(sign == "+", ahead).when(sign == "-", -ahead).otherwise(0)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), F.timestamp_micros(micros))


def iso_utc_text(ts) -> Column:
    """Format an instant as UTC text YYYY-MM-DDTHH:MM:SS.ffffff (six fraction digits, no zone)."""
    us = F.unix_micros(_col(ts))
    in_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    day = utc_date(ts).cast("string")

    def two(v):
        return F.lpad(v.cast("string"), 2, "0")

    hh = two((in_day / F.lit(MICROS_PER_HOUR)).cast("long"))
    mm = two((F.pmod(in_day, F.lit(MICROS_PER_HOUR)) / F.lit(60 * MICROS_PER_SECOND)).cast("long"))
    ss = two((F.pmod(in_day, F.lit(60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("long"))
    frac = F.lpad(F.pmod(in_day, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0")
    return F.concat(day, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("."), frac)
