"""Exact lower quantiles without gathering a group's values in one place.

``percentile_disc`` keeps every distinct value of a group in one buffer, and
a report group (one day of messages) can hold billions of distinct
microsecond lags. Here the quantile is found by radix refinement: values are
offset by their group's minimum, and each pass builds a map-side-combined
histogram of the next 21 bits per group, narrowing the target rank to one
bucket and finally to one value. A pass holds at most 2^21 histogram rows
per group whatever the group size; the number of passes follows from the
widest value span of any group (one pass for spans under 2^21, such as
travel times in seconds; two for microsecond lags of up to a month).

The result is the smallest value v with at least ``ceil(q * n)`` of the
group's values at or below v.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from roadpulse.operators.dims import join_dimension

BITS_PER_PASS = 21


def _passes(span: int) -> list[int]:
    bits = max(int(span).bit_length(), 1)
    n = -(-bits // BITS_PER_PASS)
    return [BITS_PER_PASS * i for i in range(n - 1, -1, -1)]


def lower_quantile(df: DataFrame, keys: list[str], value: str | Column, q_num: int, q_den: int,
                   out: str, carry: list[str] = (), extra: list[Column] = ()) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and ``out``, the exact
    lower quantile at q = q_num / q_den of a long-valued column, plus the
    ``extra`` aggregates (over all rows, computed in the same pass; they may
    use ``_v`` and the ``carry`` columns).

    The narrow input (keys, value, carried columns) is checkpointed once to
    the shared checkpoint folder, since every pass reads it again.
    """
    val = F.col(value) if isinstance(value, str) else value
    base = df.select(*keys, val.cast("long").alias("_v"), *carry).checkpoint(eager=True)
    cand = base.select(*keys, "_v").where(F.col("_v").isNotNull())
    stats = (base.groupBy(*keys).agg(F.count("_v").alias("n"), F.min("_v").alias("_lo"),
                                     (F.max("_v") - F.min("_v")).alias("_span"), *extra)
             .where(F.col("n") > 0)
             .withColumn("_r", F.floor((F.col("n") * q_num + (q_den - 1)) / q_den).cast("long")))
    widest = stats.agg(F.max("_span")).first()[0]  # one scalar: how many passes are needed
    extra_names = [c for c in stats.columns if c not in (*keys, "n", "_lo", "_span", "_r")]
    if widest is None:
        return stats.select(*keys, "n", F.lit(None).cast("long").alias(out), *extra_names)
    rows = (join_dimension(cand, stats.select(*keys, "_lo"), keys, "inner")
            .select(*keys, (F.col("_v") - F.col("_lo")).alias("_u")))
    state = stats.select(*keys, "_r")
    prev = None
    for shift in _passes(widest):
        if prev is not None:
            rows = (join_dimension(rows, state.select(*keys, "_p"), keys, "inner")
                    .where(F.shiftright("_u", prev) == F.col("_p")).drop("_p"))
        hist = rows.groupBy(*keys, F.shiftright("_u", shift).alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = hist.join(state, keys, "inner").withColumn("_cum", F.sum("_c").over(w))
        hit = (F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r"))
        state = ranked.where(hit).select(*keys, F.col("_b").alias("_p"),
                                         (F.col("_r") - (F.col("_cum") - F.col("_c"))).alias("_r"))
        prev = shift
    found = state.select(*keys, F.col("_p").alias("_u"))
    return (stats.join(found, keys, "left")
            .select(*keys, "n", (F.col("_lo") + F.col("_u")).alias(out), *extra_names))
