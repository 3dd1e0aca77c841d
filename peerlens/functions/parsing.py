"""Strict parsers for raw text. Malformed input returns null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    length,
    lit,
    nanvl,
    nullif,
    pmod,
    regexp_extract,
    rpad,
    substring,
    unix_micros,
    when,
    zeroifnull,
)

# Validate with a regex because Spark's cast also accepts "1d", "2f", "NaN" and hexadecimal.
_PADDED_NUMBER = (
    r"(?U)\A\s*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\s*+\z"
)


def _extract_number_text(text: Column) -> Column:
    return nullif(regexp_extract(text, _PADDED_NUMBER, 1), lit(""))


def parse_number(text: Column) -> Column:
    """Parse decimal notation with an optional sign and exponent into a finite double."""
    # Modulo infinity leaves finite values unchanged and turns infinite values into NaN.
    return nanvl(_extract_number_text(text).try_cast("double") % math.inf, lit(None))


def parse_id(text: Column) -> Column:
    """Parse a number such as ``012``, ``12.0`` or ``1.2e1``, truncated to a bigint if it fits.

    The decimal point is shifted in the string, so long ids lose no precision to rounding.
    """
    number = _extract_number_text(text)
    magnitude = F.abs(number.try_cast("double"))
    integer_part, fraction, exponent = (
        regexp_extract(number, r"([0-9]*)\.?([0-9]*)(?:[eE](.*))?\z", group)
        for group in (1, 2, 3)
    )
    n_digits = length(integer_part) + zeroifnull(exponent.try_cast("int"))
    sign = when(number.startswith("-"), "-").otherwise("")
    truncated = concat(sign, rpad(concat(integer_part, fraction), n_digits, "0"))
    return (
        when(text.rlike(r"\A[0-9]++\z"), text.try_cast("bigint"))
        .when(magnitude < 1, lit(0))
        .when(magnitude < 1e19, truncated.try_cast("bigint"))
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date from exactly eight digits in ``yyyyMMdd`` format."""
    year = substring(text, 1, 4)
    month = substring(text, 5, 2)
    day = substring(text, 7, 2)
    iso = concat_ws("-", year, month, day)
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso.try_cast("date"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    micros_per_day = lit(86_400_000_000)
    days = (micros - pmod(micros, micros_per_day)) / micros_per_day
    return date_from_unix_date(days.cast("int"))
