"""Column expressions for dates, times and time zones.

Parsing is strict: a value that matches none of the given formats is null, never a guess.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions.util import call, col

MICROS_PER_SECOND = 1_000_000


# Pattern letters and the text they can match, for a cheap shape test before parsing.
_PATTERN_SHAPES = [("yyyy", r"\d{4}"), ("MM", r"\d{2}"), ("dd", r"\d{2}"), ("HH", r"\d{2}"), ("mm", r"\d{2}"),
                   ("ss", r"\d{2}"), ("M", r"\d{1,2}"), ("d", r"\d{1,2}"), ("H", r"\d{1,2}"), ("h", r"\d{1,2}"),
                   ("a", "[AaPp][Mm]")]


def format_shape(fmt: str) -> str:
    """A regular expression that every text matching the datetime pattern ``fmt`` matches."""
    out, i = [], 0
    while i < len(fmt):
        if fmt[i] == "'":
            j = fmt.index("'", i + 1)
            out.append(re.escape(fmt[i + 1:j]))
            i = j + 1
            continue
        if fmt[i] == "[":
            j = fmt.index("]", i)
            out.append("(?:" + format_shape(fmt[i + 1:j]) + ")?")
            i = j + 1
            continue
        if fmt[i] == "S":
            j = i
            while j < len(fmt) and fmt[j] == "S":
                j += 1
            out.append(r"\d{1,%d}" % (j - i))
            i = j
            continue
        for letters, rx in _PATTERN_SHAPES:
            if fmt.startswith(letters, i):
                out.append(rx)
                i += len(letters)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return "".join(out)


def parse_date(c, formats: Sequence[str]) -> Column:
    """First format that parses wins, else null.

    Each format is tried only on text of its shape, so rows never pay for a failed parse
    of a format they cannot match; ``yyyy-MM-dd`` and ``yyyy/MM/dd`` use the fast date cast.
    """
    c = F.trim(col(c))
    out = None
    for f in formats:
        shape = c.rlike("^" + format_shape(f) + "$")
        if f in ("yyyy-MM-dd", "yyyy/MM/dd"):
            parsed = F.regexp_replace(c, "/", "-").try_cast("date")
        else:
            parsed = call("try_to_date", c, F.lit(f))
        out = F.when(shape, parsed) if out is None else out.when(shape, parsed)
    return F.coalesce(out) if out is not None else F.lit(None).cast("date")


def try_timestamp_ntz(text, fmt: str) -> Column:
    """``to_timestamp_ntz`` that gives null instead of failing on text the format rejects.

    Only text of the format's shape is parsed; the strict parser then runs on rows the
    lenient ``try_to_timestamp`` accepted, so the wall time is read exactly, independent of
    the session time zone.
    """
    t = col(text)
    shape = t.rlike("^" + format_shape(fmt) + "$")
    ok = shape & F.try_to_timestamp(t, F.lit(fmt)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(t, F.lit(fmt)))


def parse_timestamp_ntz(c, formats: Sequence[str]) -> Column:
    """Wall-clock timestamp without zone; first matching format wins, else null."""
    c = F.trim(col(c))
    return F.coalesce(*[try_timestamp_ntz(c, f) for f in formats])


def combine_date_time(date, time, date_format: str, time_format: str) -> Column:
    """Date and time strings to one wall-clock timestamp; null if either is null or bad."""
    text = F.concat(F.trim(col(date)), F.lit(" "), F.trim(col(time)))
    return try_timestamp_ntz(text, f"{date_format} {time_format}")


def time_of_day_micros(c) -> Column:
    """``HH:mm:ss`` with an optional fraction to microseconds since midnight; else null."""
    v = F.trim(col(c))
    ok = v.rlike(r"^\d{1,2}:\d{2}:\d{2}(\.\d{1,6})?$")
    parts = F.split(v, ":")
    h = F.element_at(parts, 1).try_cast("long")
    m = F.element_at(parts, 2).try_cast("long")
    sec = F.element_at(parts, 3).try_cast("decimal(9,6)")
    micros = ((h * 60 + m) * 60 * MICROS_PER_SECOND + (sec * MICROS_PER_SECOND).cast("long"))
    return F.when(ok, F.when((h < 24) & (m < 60) & (sec < 60), micros))


def repair_century(c) -> Column:
    """Dates ``MM/dd/10yy`` written with a wrong century become ``MM/dd/20yy``."""
    return F.regexp_replace(col(c), r"^(\d{1,2})/(\d{1,2})/10(\d{2})$", "$1/$2/20$3")


def midnight_as_zero(c) -> Column:
    """A time of ``24:00`` or ``24:00:00`` becomes ``00:00``/``00:00:00`` of the same day."""
    return F.regexp_replace(F.trim(col(c)), r"^24:00(:00)?$", "00:00$1")


def hhmm_to_time(c) -> Column:
    """Local ``HHMM`` (unpadded allowed) to ``HH:mm``; ``2400`` is ``00:00``; else null."""
    v = F.trim(col(c))
    v = F.regexp_replace(v, r"\.0+$", "")
    padded = F.when(v.rlike(r"^\d{1,4}$"), F.lpad(v, 4, "0"))
    hh = F.substring(padded, 1, 2)
    mm = F.substring(padded, 3, 2)
    valid = (hh.cast("int") <= 24) & (mm.cast("int") < 60) & ~((hh == "24") & (mm != "00"))
    return F.when(valid, F.concat(F.when(hh == "24", F.lit("00")).otherwise(hh), F.lit(":"), mm))


def wall_as_utc(wall) -> Column:
    """The instant at which a UTC clock shows this wall time, whatever the session's time zone."""
    since_epoch = (col(wall) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("interval second")
    return F.timestamp_micros((since_epoch.cast("decimal(20,6)") * MICROS_PER_SECOND).cast("long"))


def utc_as_wall(instant) -> Column:
    """What a UTC clock shows at this instant, whatever the session's time zone."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / MICROS_PER_SECOND).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def wall_to_instant(ts_ntz, zone) -> Column:
    """Local wall time in ``zone`` (a string or Column of IANA names) to an instant.

    A wall time that occurs twice (the repeated hour when clocks fall back) maps to
    standard time; a wall time skipped by a spring-forward change maps past the gap.
    """
    z = F.lit(zone) if isinstance(zone, str) else col(zone)
    wall = wall_as_utc(ts_ntz)
    # Spark resolves a repeated wall time to the earlier (daylight) instant; when the
    # instant one hour later shows the same wall time, the standard-time reading is that one.
    earlier = F.to_utc_timestamp(wall, z)
    later = earlier + F.expr("INTERVAL 1 HOUR")
    return F.when(F.from_utc_timestamp(later, z) == wall, later).otherwise(earlier)


def fixed_offset_to_instant(ts_ntz, hours_behind_utc: int) -> Column:
    """Wall time at a fixed offset ``UTC-hours`` to an instant."""
    return wall_as_utc(col(ts_ntz) + F.make_dt_interval(F.lit(0), F.lit(hours_behind_utc)))


def instant_to_wall(ts, zone: str) -> Column:
    """An instant as wall time (no zone) in ``zone``."""
    return utc_as_wall(F.from_utc_timestamp(col(ts), zone))


def epoch_seconds_to_instant(c) -> Column:
    return F.timestamp_seconds(col(c))


def week_ending_sunday(d) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding date ``d``."""
    return F.next_day(F.date_sub(col(d), 1), "Sun")


def clock_elapsed_seconds(period, clock, regulation_periods: int = 4,
                          period_s: float = 720.0, overtime_s: float = 300.0) -> Column:
    """Seconds since the start from a period number and ``PTmmMss.ssS`` time remaining.

    Periods up to ``regulation_periods`` last ``period_s``, later ones ``overtime_s``.
    Any other clock form gives null.
    """
    p = col(period)
    pattern = r"^PT(\d+)M(\d+(?:\.\d{1,3})?)S$"
    v = F.trim(col(clock))
    ok = v.rlike(pattern)
    # exact decimal arithmetic, so elapsed times land on whole hundredths without drift
    remaining = (F.regexp_extract(v, pattern, 1).cast("decimal(12,3)") * 60
                 + F.regexp_extract(v, pattern, 2).cast("decimal(12,3)"))
    reg = F.lit(regulation_periods)
    before = F.when(p <= reg, (p - 1) * F.lit(period_s).cast("decimal(12,3)")).otherwise(
        reg * F.lit(period_s).cast("decimal(12,3)") + (p - reg - 1) * F.lit(overtime_s).cast("decimal(12,3)"))
    length = F.when(p <= reg, F.lit(period_s)).otherwise(F.lit(overtime_s)).cast("decimal(12,3)")
    return F.when(ok & p.isNotNull() & (p >= 1), (before + length - remaining).cast("double"))


def parse_hour_ending(c, date_format: str = "MM/dd/yyyy", rollover: bool = True) -> Column:
    """``<date> HH:mm`` hour-ending text (optionally marked `` DST``) to a wall-clock timestamp.

    ``24:00`` is midnight of the next day with ``rollover``, else of the same day. The hour
    must be the whole time part, so ``10:24:00`` is never taken for ``24:00``.
    """
    v = F.regexp_replace(F.trim(col(c)), r"\s+DST$", "")
    pattern = r"^(\S+)\s+(\d{1,2}):(\d{2})$"
    date = parse_date(F.regexp_extract(v, pattern, 1), [date_format])
    h = F.regexp_extract(v, pattern, 2).try_cast("int")
    m = F.regexp_extract(v, pattern, 3).try_cast("int")
    ok = v.rlike(pattern) & (h <= 24) & (m < 60) & ~((h == 24) & (m != 0))
    day = F.when((h == 24) & F.lit(rollover), F.date_add(date, 1)).otherwise(date)
    hour = F.when(h == 24, F.lit(0)).otherwise(h)
    ts = day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, m)
    return F.when(ok & date.isNotNull(), ts)


def timestamp_from_parts(year, month, day, hour, minute) -> Column:
    """Five numeric columns to a wall-clock timestamp; impossible dates give null."""
    y, mo, d, h, mi = (col(x) for x in (year, month, day, hour, minute))
    text = F.format_string("%04d-%02d-%02d %02d:%02d", y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"),
                           mi.cast("int"))
    return F.when(y.isNotNull() & mo.isNotNull() & d.isNotNull() & h.isNotNull() & mi.isNotNull(),
                  try_timestamp_ntz(text, "yyyy-MM-dd HH:mm"))


def round_to_unit(ts, seconds: int) -> Column:
    """Round a wall-clock timestamp to the nearest multiple of ``seconds`` (ties to even)."""
    step = seconds * MICROS_PER_SECOND
    return utc_as_wall(F.timestamp_micros((F.bround(F.unix_micros(wall_as_utc(ts)) / step) * step).cast("long")))
