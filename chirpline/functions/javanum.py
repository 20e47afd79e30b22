"""Number, flag and time rules of the archive format, as Spark column expressions.

The archive was written for a JVM reader, so a field is valid exactly when the JVM's
``Long.parseLong``, ``Integer.parseInt``, ``Double.parseDouble`` or
``Float.parseFloat`` would accept it.  Spark's own casts are more lenient (they trim
integers and accept ``inf`` and ``nan``), so every cast here is guarded by the JVM
grammar as a regular expression first.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Integers: optional sign, ASCII digits, nothing else (no padding, no exponent).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Floating point as the JVM reads it: optional padding (characters up to U+0020),
# optional sign, then NaN, Infinity, a decimal with optional exponent, or a hex
# float with binary exponent; decimals and hex floats may end in f, F, d or D.
_DECIMAL = r"(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?"
_HEX = r"0[xX](([0-9a-fA-F]+\.?)|([0-9a-fA-F]*\.[0-9a-fA-F]+))[pP][+-]?[0-9]+"
FLOAT_PATTERN = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|((" + _DECIMAL + "|" + _HEX + r")[fFdD]?))[\x00-\x20]*\z"
)

# Times the tweet table accepts: a date, optionally a space or T and a time of day,
# an optional fraction and an optional Z or +HH:MM offset.
TABLE_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# The archive's own time layout, used by the per-day reports.
ARCHIVE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def empty_to_null(col: Column) -> Column:
    """An absent field (null) and an empty field both mean "use the default"."""
    return F.nullif(col, F.lit(""))


def jvm_integer(text: Column, spark_type: str) -> Column:
    """Value of ``text`` as a JVM integer of the given width; null if invalid or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(spark_type))


def jvm_floating(text: Column, spark_type: str) -> Column:
    """Value of ``text`` as a JVM double or float; null if the JVM would reject it."""
    return F.when(text.rlike(FLOAT_PATTERN), text.try_cast(spark_type))


def jvm_flag(text: Column) -> Column:
    """True only for ``true`` in any letter case; every other text, and absence, is false."""
    return F.coalesce(F.lower(text) == F.lit("true"), F.lit(False))


def archive_time(text: Column) -> Column:
    """UTC timestamp of an archive time ``yyyy-MM-dd HH:mm:ss``; null unless exactly that layout and a real time."""
    return F.when(
        text.rlike(ARCHIVE_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def table_time(text: Column) -> Column:
    """UTC timestamp under the tweet table's rule; null when the text is not a valid time."""
    return F.when(text.rlike(TABLE_TIME_PATTERN), text.try_cast("timestamp"))
