"""Column expressions shared by the operators.  All are Spark built-ins, so they stay inside
whole-stage code generation; none of them calls back into Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest and smallest values of a signed 64-bit integer, written as text, for the strict
# integer check below.
_BIGINT_MAX = "9223372036854775807"
_BIGINT_MIN_ABS = "9223372036854775808"


def trim_blanks(col: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs (nothing else)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^[ \t]+|[ \t]+\z", "")


def is_bigint_text(text: Column) -> Column:
    """True when ``text`` is a base-10 integer (optional sign, digits only) that fits in BIGINT.

    The check is textual, so it neither accepts ``1.0``, ``1e3`` or embedded blanks nor
    depends on the lenient parsing of a cast.
    """
    sign_free = F.regexp_replace(text, r"^[+-]", "")
    digits = F.regexp_replace(sign_free, r"^0+(?=\d)", "")
    negative = text.startswith("-")
    limit = F.when(negative, F.lit(_BIGINT_MIN_ABS)).otherwise(F.lit(_BIGINT_MAX))
    fits = (F.length(digits) < 19) | ((F.length(digits) == 19) & (digits <= limit))
    return F.coalesce(text.rlike(r"^[+-]?[0-9]+\z") & fits, F.lit(False))


def to_bigint(text: Column) -> Column:
    """Cast text already checked by :func:`is_bigint_text`; anything else becomes null."""
    return F.when(is_bigint_text(text), text.try_cast("bigint"))


def normalise_action(col: Column | str) -> Column:
    """Follow-feed action in canonical form: blanks trimmed, lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def text_or_empty(col: Column | str) -> Column:
    """A string column with null shown as empty text, for report sentences."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def utc_date(timestamp: Column | str) -> Column:
    """The calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """The start of the hour in UTC, also where the session's time zone is half an hour off."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
