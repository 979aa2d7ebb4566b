"""Keys, labels and measures derived from trip records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    md5,
    substr,
    trim,
    try_element_at,
    when,
)

from tripflow.functions.text import matches_fully
from tripflow.functions.times import seconds_between

# Payment type codes used in trip records.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def payment_description(code: Column) -> Column:
    """Look up the description of a payment type code; null if the code is unmapped."""
    lookup = map_from_arrays(
        lit(list(PAYMENT_TYPES)), lit(list(PAYMENT_TYPES.values()))
    )
    return try_element_at(lookup, code.try_cast("int"))


def surrogate_key(*cols: Column) -> Column:
    """Return the MD5 hex digest of the columns joined by ``-``, treating nulls as empty strings."""
    return md5(concat_ws("-", *(coalesce(col.cast("string"), lit("")) for col in cols)))


def route_label(pickup_zone: Column, dropoff_zone: Column) -> Column:
    return concat(pickup_zone, lit(" / "), dropoff_zone)


def base_id(base: Column) -> Column:
    """Derive a short ID for a dispatching base: ``B00021`` becomes ``s/015``.

    The number after the first character is formatted as hexadecimal and prefixed with ``s/`` if
    divisible by 7, else ``a/`` if divisible by 3, else ``e/``. Returns null if there is no valid
    number.
    """
    digits = trim(substr(base, lit(2)))
    number = digits.try_cast("bigint")
    prefix = when(number % 7 == 0, "s/").when(number % 3 == 0, "a/").otherwise("e/")
    hexadecimal = lower(F.hex(number))
    padded = lpad(hexadecimal, greatest(length(hexadecimal), lit(3)), lit("0"))
    return when(matches_fully(digits, r"\d{1,18}"), concat(prefix, padded))


def trip_hours(trip: Column) -> Column:
    """Return the duration of a trip struct in fractional hours."""
    return (
        seconds_between(trip["pickup_datetime"], trip["dropoff_datetime"]).cast(
            "double"
        )
        / 3600
    )
