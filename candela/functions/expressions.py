"""Column expressions shared by the market jobs.

All of them are built from native Spark SQL functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the range a
# timestamp column can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# Candle granularity names of the exchange API and their length in seconds.
GRANULARITY_SECONDS = {
    "ONE_MINUTE": 60,
    "FIVE_MINUTE": 300,
    "FIFTEEN_MINUTE": 900,
    "ONE_HOUR": 3600,
    "SIX_HOUR": 21600,
    "ONE_DAY": 86400,
}

# What counts as a number: decimal notation, or the names of the non-finite doubles.
_NUMBER = r"(?i)^\s*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity))\s*$"
_DATE_TIME = r"^\s*\d{4}-\d{2}-\d{2}([T ].*)?$"
_ZONELESS = r"^\s*\d{4}-\d{2}-\d{2}([T ][\d:.]*)?\s*$"

# Non-numeric JSON number tokens arrive quoted when a parsed field is read as text.
_QUOTED_NUMBER = r'^"(NaN|[+-]?Infinity)"$'


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_json(text: Column | str, kind: str) -> Column:
    """The whole text as one JSON value of the Spark type ``kind``, else null.

    Reading it as the only element of an array also turns down what Spark's
    parser would overlook: text after the value, several values, single quotes.
    Invalid UTF-8 is no JSON either.
    """
    t = col_(text)
    whole = F.when(F.is_valid_utf8(t), F.concat(F.lit("["), t, F.lit("]")))
    read = F.from_json(whole, f"array<{kind}>", {"allowSingleQuotes": "false"})
    single = F.filter(F.array(read), lambda values: F.size(values) == 1)  # names the parsed array, so it is parsed once
    return F.get(F.get(single, F.lit(0)), F.lit(0))


def json_field(fields: Column, name: str) -> Column:
    """Value of a key in a parsed JSON object, null if absent. Of a repeated key the last value counts."""
    place = F.array_position(F.reverse(F.map_keys(fields)), F.lit(name)) - 1
    return F.get(F.reverse(F.map_values(fields)), place.cast("int"))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that Spark evaluates once per row, whatever is built on them.

    Spark copies the expression behind a column into every filter and column
    that uses it, which for parsed JSON means a parser call each. Nothing is
    copied past an ``explode``, so the columns come out of one with a single row.
    """
    values = F.struct(*[c.alias(name) for name, c in columns.items()])
    return (df.select("*", F.explode(F.array(values)).alias("_computed"))
            .select(*[F.col(c) for c in df.columns if c not in columns], *[F.col(f"_computed.{name}") for name in columns]))


def lenient_double(text: Column | str) -> Column:
    """Number or numeric text as double; anything else becomes null.

    NaN and infinities are kept, matching a permissive ``float()`` coercion.
    """
    return F.regexp_extract(F.regexp_replace(col_(text), _QUOTED_NUMBER, "$1"), _NUMBER, 1).try_cast("double")


def whole_number(text: Column | str) -> Column:
    """A whole number (``3``, ``"3"`` or ``3.0``) as bigint, else null."""
    d = lenient_double(text)
    ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(9.2e18)) & (d == F.floor(d))
    return F.when(ok, d.try_cast("bigint"))


def notional(volume: Column | str, price: Column | str) -> Column:
    """Traded value: volume times price, a missing side counting as zero."""
    return F.coalesce(col_(volume), F.lit(0.0)) * F.coalesce(col_(price), F.lit(0.0))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Whole epoch seconds as a timestamp, null outside the years 1 to 9999."""
    in_range = seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(seconds))


def truncated_epoch_seconds(text: Column | str) -> Column:
    """Numeric text or number read as epoch seconds with the fraction dropped."""
    return lenient_double(text).try_cast("bigint")


def iso_text_to_timestamp(text: Column | str) -> Column:
    """ISO-8601 date or date-time text of the years 1 to 9999 as a timestamp, UTC unless it names a zone."""
    times = F.array(F.try_to_timestamp(F.regexp_extract(col_(text), _DATE_TIME, 0)))  # no match gives "", which is no time
    return F.get(F.filter(times, lambda t: F.unix_seconds(t).between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))), F.lit(0))


def zoneless_text_to_timestamp(text: Column | str) -> Column:
    """Like :func:`iso_text_to_timestamp`, but text with a zone gives null."""
    return iso_text_to_timestamp(F.regexp_extract(col_(text), _ZONELESS, 0))


def iso_timestamp_text(ts: Column | str) -> Column:
    """Zoneless ISO-8601 text; the fraction is written only when it is not zero."""
    t = col_(ts)
    whole = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(t) - F.floor(F.unix_micros(t) / 1_000_000) * 1_000_000
    return F.when(micros == 0, whole).otherwise(
        F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def granularity_seconds(name: Column | str) -> Column:
    """Granularity name in seconds; numeric text passes through as its number."""
    g = col_(name)
    names = F.create_map(*[x for k, v in GRANULARITY_SECONDS.items() for x in (F.lit(k), F.lit(v).cast("bigint"))])
    return F.coalesce(F.try_element_at(names, g), whole_number(g))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in seconds, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def split_pair(pair_id: Column | str) -> tuple[Column, Column]:
    """Base and quote currency of a pair id, split at the first ``-``."""
    parts = F.split(col_(pair_id), "-", 2)
    return F.get(parts, 0), F.get(parts, 1)
