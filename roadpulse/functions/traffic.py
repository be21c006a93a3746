"""The reading arithmetic as column expressions.

- speed noise is added only when the raw speed is above 5, so a stopped or
  crawling road is never pushed to zero or below;
- the vehicle estimate divides free-flow speed by the noised speed, multiplies
  by 20, truncates toward zero, adds the count noise and takes the absolute
  value; a speed of zero or less gives exactly 100.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NOISE_FLOOR = 5          # speeds above this get noise
VEHICLES_PER_RATIO = 20  # vehicles at free flow
STANDSTILL_COUNT = 100   # count reported for a zero or negative speed
LARGEST_COUNT = 1e18     # absurd free-flow speeds end here instead of overflowing


def jitter_speed(raw_speed: Column, noise: Column) -> Column:
    return F.when(raw_speed > NOISE_FLOOR, F.coalesce(F.try_add(raw_speed, noise), raw_speed)).otherwise(raw_speed)


def jitter_count(free_flow: Column, speed: Column, noise: Column) -> Column:
    return F.when(speed > 0, F.abs(F.least(F.greatest(free_flow / speed * VEHICLES_PER_RATIO, F.lit(-LARGEST_COUNT)),
                                                    F.lit(LARGEST_COUNT)).cast("long") + noise)) \
            .otherwise(F.lit(STANDSTILL_COUNT).cast("long"))


_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def plain_decimal(x: Column) -> Column:
    """Shortest plain decimal text that reads back as the same double
    (0.0005, 12.649, 0.0), never scientific notation.

    Spark already prints the shortest round-trip digits; only its scientific
    form (``5.0E-4``, ``1.2345E7``) is rewritten into positional notation.
    """
    text = x.cast("string")
    sign = F.regexp_extract(text, _SCI, 1)
    digits = F.concat(F.regexp_extract(text, _SCI, 2),
                      F.regexp_replace(F.regexp_extract(text, _SCI, 3), "0+$", ""))
    exp = F.regexp_extract(text, _SCI, 4).cast("int")
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    return (F.when(~text.rlike(_SCI), text)
            .when(exp < 0, small)
            .when(n <= exp + 1, whole)
            .otherwise(_positional_split(sign, digits, exp)))


def _positional_split(sign: Column, digits: Column, exp: Column) -> Column:
    head = F.substring(digits, F.lit(1), exp + 1)
    tail = digits.substr(exp + 2, F.length(digits))
    return F.concat(sign, head, F.lit("."), tail)


def format_coordinates(lat: Column, lon: Column) -> Column:
    """``lat, lon`` as plain decimals; null when either is null.

    Applied to the road-point dimension, which is small, not to readings.
    """
    return F.when(lat.isNotNull() & lon.isNotNull(),
                  F.concat_ws(", ", plain_decimal(lat), plain_decimal(lon)))
