"""Repeatable noise for speeds and vehicle counts.

Noise drawn from a random generator would give other readings on every
rerun or retried task. Here the noise is a pure function of
(seed, salt, location_id, poll_ts): the first 8 hex digits of the MD5 of
``seed|salt|location_id|epoch microseconds`` read as an integer ``h``, and
``h mod (2a + 1) - a`` lies in [-a, a]. Task retries, restarts and any
partitioning give the same values.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DEFAULT_SEED = 42
SPEED_SALT, SPEED_SPREAD = "speed", 2   # speed noise in [-2, 2]
COUNT_SALT, COUNT_SPREAD = "count", 3   # vehicle-count noise in [-3, 3]


def key_hash(seed: int, salt: str, location_id: Column, poll_ts: Column) -> Column:
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(salt), location_id.cast("string"),
                       F.unix_micros(poll_ts).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def keyed_noise(seed: int | None, salt: str, spread: int, location_id: Column, poll_ts: Column) -> Column:
    """Integer noise in [-spread, spread]; zero when ``seed`` is None."""
    if seed is None:
        return F.lit(0).cast("long")
    return F.pmod(key_hash(seed, salt, location_id, poll_ts), F.lit(2 * spread + 1)) - F.lit(spread)
