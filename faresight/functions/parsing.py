"""Tolerant parsing of ride text.

History arrives as all-text CSV and the feed as raw JSON lines, both with dirty
values. Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on tables and streams alike; unreadable input
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A finite decimal number with optional surrounding white space: optional sign,
# digits with an optional decimal point, optional exponent. Commas, currency
# signs, units, words, NaN and infinity spellings do not match.
DECIMAL_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# A whole number with optional surrounding white space and sign.
INTEGER_PATTERN = r"^\s*([+-]?\d+)\s*$"

# Ride time text: yyyy-MM-dd HH:mm:ss, a 'T' allowed in place of the space and
# an optional fraction of up to six digits, with optional surrounding space.
TIMESTAMP_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)\s*$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Wire format of ride times in the feed and in exported lines.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The ride record of the feed, every field nullable.
RIDE_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("driver_id", T.IntegerType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

RIDE_FIELDS = [f.name for f in RIDE_SCHEMA.fields]

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Text read as a finite double, else NULL (negative values stay)."""
    text = F.regexp_extract(_col(c), DECIMAL_PATTERN, 1)
    value = text.try_cast("double")
    return F.when(F.abs(value) < F.lit(_INF), value)


def parse_integer(c: Column | str) -> Column:
    """Text read as a 32-bit integer, else NULL."""
    text = F.regexp_extract(_col(c), INTEGER_PATTERN, 1)
    return text.try_cast("int")


def parse_event_time(c: Column | str) -> Column:
    """Ride time text read as a UTC timestamp, else NULL.

    Other layouts, words and impossible dates or times give NULL. The session
    zone must be UTC (see ``faresight.session.use_utc``).
    """
    text = _col(c)
    normal = F.regexp_replace(text, TIMESTAMP_PATTERN, "$1 $2")
    return F.when(text.rlike(TIMESTAMP_PATTERN),
                  F.try_to_timestamp(normal, F.lit(TIMESTAMP_FORMAT)))


def _empty_ride() -> Column:
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in RIDE_SCHEMA.fields])


# Text fields are first read as they stand, to tell text from numbers and objects.
_RAW_RIDE = ", ".join(f"{f.name}:{'variant' if f.dataType.typeName() == 'string' else f.dataType.simpleString()}"
                      for f in RIDE_SCHEMA.fields)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _of_its_type(value: Column, kind: str) -> Column:
    if kind == "string":
        return F.when(F.to_json(value).startswith('"'), F.try_variant_get(value, "$", "string"))
    if kind == "double":
        return F.when(F.abs(value) < F.lit(_INF), value)
    return value


def ride_fields(c: Column | str) -> Column:
    """A raw feed line parsed against the ride schema, for field access.

    Every field of a line that is not a JSON object is NULL.
    """
    # read as the first of two elements of an array, so that a line with more than one object in it is told apart
    read = F.from_json(F.concat(F.lit("["), _col(c), F.lit(",{}]")), f"array<struct<{_RAW_RIDE}>>", _STRICT_JSON)
    return F.element_at(F.transform(F.when(F.size(read) == 2, read), lambda ride: F.struct(
        *[_of_its_type(ride[f.name], f.dataType.typeName()).alias(f.name) for f in RIDE_SCHEMA.fields])), 1)


def decode_ride(c: Column | str) -> Column:
    """A raw feed line decoded against the ride schema, permissively.

    Missing keys, JSON nulls and values of the wrong JSON type (a quoted number
    for a number, text for the driver) become NULL field by field; other keys are
    ignored. A line that is not a JSON object gives a struct of NULLs, never a
    NULL struct.
    """
    return F.coalesce(ride_fields(c), _empty_ride())
