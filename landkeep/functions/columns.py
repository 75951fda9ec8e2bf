"""Column expressions shared by the batch and streaming jobs.

Every function here takes and returns a ``Column`` built from Spark's own
functions, so the work stays inside whole-stage code generation and gives the
same answer whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone whose calendar days name the compacted files.
DEFAULT_ZONE = "Europe/Rome"

# Largest distance from 1970 that a microsecond timestamp holds for sure, in milliseconds.
MAX_TIMESTAMP_MS = 9_000_000_000_000_000

# Key used for rows whose time or routing field is null.
UNKNOWN_KEY = "unknown"

# Characters that Java's String.trim removes: U+0000 through U+0020.
ASCII_CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Word rule: a word is a maximal run of ASCII letters and apostrophes; every
# other character separates words.
WORD_PATTERN = r"[a-zA-Z']+"

# A payload is a strict 32-bit decimal: optional sign, ASCII digits, nothing else.
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"

# Rejection reasons for payloads that are not strict 32-bit decimals.
REASON_NULL = "null"
REASON_OUT_OF_RANGE = "out_of_range"
REASON_NOT_INTEGER = "not_integer"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds, rounded toward minus infinity."""
    return F.unix_millis(_col(ts))


def epoch_ms_to_utc_ntz(ms: Column | str) -> Column:
    """Epoch milliseconds to the UTC wall-clock time as ``timestamp_ntz``.

    Going through ``timestamp_ntz`` keeps the result independent of the
    session time zone.  Instants that a timestamp cannot hold give null.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    held = F.when(_col(ms).between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), _col(ms))
    return F.timestamp_add("MILLISECOND", held, epoch)


def _date_key(ntz: Column) -> Column:
    # Casts of zone-less times ignore the session time zone; date_format does not.
    return F.regexp_replace(ntz.cast("date").cast("string"), "(?<=[0-9])-", "")


def local_day_key(ms: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar date of an epoch-ms instant in ``zone`` as ``yyyyMMdd``.

    Years above 9999 keep a leading ``+``; a null instant gives null, and so
    does one that a timestamp cannot hold, such as nanoseconds taken as
    milliseconds.
    """
    utc = epoch_ms_to_utc_ntz(ms)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return _date_key(local)


def utc_day_key(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-ms instant as ``yyyyMMdd``."""
    return _date_key(epoch_ms_to_utc_ntz(ms))


def day_key_or_unknown(ms: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Local day key, or ``unknown`` when the instant is null."""
    return F.coalesce(local_day_key(ms, zone), F.lit(UNKNOWN_KEY))


def is_strict_int32(payload: Column | str) -> Column:
    """True when the text is an optional sign and ASCII digits fitting int32."""
    p = _col(payload)
    return p.rlike(STRICT_INT_PATTERN) & p.try_cast("int").isNotNull()


def strict_int32(payload: Column | str) -> Column:
    """Parse a strict signed 32-bit decimal; null for anything else.

    A plain cast would also accept padded text such as ``" 7"``, so the
    whole text is matched first.
    """
    p = _col(payload)
    return F.when(p.rlike(STRICT_INT_PATTERN), p.try_cast("int"))


def payload_rejection(payload: Column | str) -> Column:
    """Why a payload is not a strict 32-bit decimal; null when it is one."""
    p = _col(payload)
    return (
        F.when(p.isNull(), F.lit(REASON_NULL))
        .when(~p.rlike(STRICT_INT_PATTERN), F.lit(REASON_NOT_INTEGER))
        .when(p.try_cast("int").isNull(), F.lit(REASON_OUT_OF_RANGE))
    )


def is_listed_record(payload: Column | str) -> Column:
    """True when the text is a record as ``id,name,email,destination`` with a strict 32-bit id; never null."""
    parts = F.split(_col(payload), ",", -1)
    return F.coalesce((F.size(parts) == 4) & is_strict_int32(F.get(parts, F.lit(0))), F.lit(False))


def wrap_to_int32(value: Column | str) -> Column:
    """Low 32 bits of a long read as a signed int (2147483648 gives -2147483648)."""
    return F.shiftright(F.shiftleft(_col(value), 32), 32).cast("int")


def user_name(raw: Column | str) -> Column:
    """``user <raw>``."""
    return F.concat(F.lit("user "), _col(raw).cast("string"))


def user_email(raw: Column | str, domain: str = "gmail.com") -> Column:
    """``<raw>@<domain>``."""
    return F.concat(_col(raw).cast("string"), F.lit("@" + domain))


def modulo_bucket(value: Column | str, n: int) -> Column:
    """``value mod n`` as text, ``"0"`` to ``"n-1"``."""
    return F.pmod(_col(value), F.lit(n)).cast("string")


def seeded_day(raw: Column | str, seed: int = 42, days: int = 20) -> Column:
    """Deterministic day of month in ``[1, days]`` from a seeded hash of the text.

    The first eight hex digits of ``md5("<seed>:<raw>")`` are read as an
    unsigned number; a retried task therefore draws the same day.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(raw).cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (F.pmod(head, F.lit(days)) + 1).cast("int")


def local_midnight_ms(year: int, month: int, day: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch ms of 00:00 on ``year-month-day`` in ``zone``."""
    ts = F.make_timestamp(
        F.lit(year), F.lit(month), day, F.lit(0), F.lit(0), F.lit(0), F.lit(zone)
    )
    return F.unix_millis(ts)


def window_start_ms(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ms``."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(size_ms))


def trim_ascii_controls(text: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends, like Java's ``String.trim``."""
    return F.btrim(_col(text), F.lit(ASCII_CONTROL_AND_SPACE))


def strip_carriage_return(line: Column | str) -> Column:
    """Drop one trailing ``\\r`` so that ``\\r\\n`` ends a line."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def compact_iso_instant(ts: Column | str) -> Column:
    """UTC instant as ``yyyyMMdd'T'HHmmss.SSS'Z'``, safe in a folder name."""
    ms = epoch_ms(ts)
    seconds = F.substring_index(epoch_ms_to_utc_ntz(ms).cast("string"), ".", 1)
    millis = F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0")
    return F.concat(F.translate(seconds, " -:", "T"), F.lit("."), millis, F.lit("Z"))
