"""Quality rules: base counts, then robust multivariate outliers.

Every text gets five counts. Two fixed rules reject texts that are too short
or mostly repeat themselves. The rest are judged against their own language
and source: the transformed counts of a group's documents form a cloud whose
centre and covariance are estimated by the minimum covariance determinant
(the half-or-more of the documents that lie closest together), so junk cannot
hide itself by widening the estimate. A document is rejected when its squared
Mahalanobis distance exceeds a chi-square limit and it deviates towards junk.

Everything is DataFrame expressions. The texts are read once for the counts;
the estimation steps run over the narrow counts and return one row per group.

Defined cases: a null or blank text has no words and fails the base rules; null
language or source form groups of their own; sources with fewer than
``MIN_GROUP`` documents that pass the base rules are judged by all documents of
their language, those of large sources included, and where these are fewer too,
by all documents; equal rows get equal verdicts; extra columns of the input pass
through ``reject_documents`` untouched.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import SPACES, let, stored, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP = 200
#: Share of a group's documents that the estimate rests on.
CORE_SHARE = 0.75
#: Upper tail of the chi-square distribution beyond which a document is an outlier.
TAIL = 1e-7
STEPS = 3
#: Smallest standard deviation of each feature: a group whose documents all
#: agree must not reject a single stray symbol.
FEATURES = {"word_length": 0.06, "symbols": 0.03, "dup_lines": 0.12, "repeats": 0.15}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def chi_square_tail(x: float, dims: int) -> float:
    """P(chi-square with an even number of dimensions > x)."""
    return math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(dims // 2))


def chi_square_limit(tail: float, dims: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_tail(mid, dims) > tail else (low, mid)
    return high


def repeated_words(w: Column) -> Column:
    """Words inside three-word windows that occur at least twice."""
    hashed = F.transform(w, lambda x: F.xxhash64(x))
    windows = let(hashed, lambda h: F.slice(F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))),
                                            1, F.greatest(F.size(h) - 2, F.lit(0))))

    def covered(h: Column) -> Column:
        keyed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        again = let(keyed, lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"])
                                              | (F.get(s, k + 1)["h"] == x["h"])))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), x - F.get(p, k - 1)))),
            F.lit(0), lambda a, x: a + x))

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_counts(text: Column) -> Column:
    """Struct of the five base counts of a text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words")))


def base_failed(c: Column) -> Column:
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])


def features(c: Column) -> list[Column]:
    """The counts as rates on scales where ordinary prose is roughly normal."""
    n = F.greatest(c["n_words"], F.lit(1)).cast("double")
    return [F.log(F.greatest(c["word_chars"] / n, F.lit(1.0))), F.sqrt(c["n_symbols"] / n),
            F.sqrt(c["n_dup_lines"] / n), F.sqrt(c["n_repeat_words"] / n)]


def counted(docs: DataFrame) -> DataFrame:
    """Each row whole in ``row``, with its counts ``c`` and feature vector ``x0..``."""
    out = docs.select(F.struct("*").alias("row"), F.col("lang").cast("string").alias("lang"),
                      F.col("source").cast("string").alias("source"), text_counts(F.col("text")).alias("c"))
    return out.select("row", "lang", "source", "c", *[x.alias(f"x{k}") for k, x in enumerate(features(F.col("c")))])


def factored(groups: DataFrame, dims: int) -> DataFrame:
    """Adds the Cholesky factor ``f*_*`` of each group's covariance ``s*_*``,
    column after column so that later entries refer to earlier ones."""
    for i in range(dims):
        for j in range(i + 1):
            rest = F.col(f"s{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"f{i}_{k}") * F.col(f"f{j}_{k}")
            groups = groups.withColumn(f"f{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j
                                       else rest / F.col(f"f{j}_{j}"))
    return groups


def with_distance(points: DataFrame, dims: int) -> DataFrame:
    """Adds the squared Mahalanobis distance, by forward substitution."""
    for i in range(dims):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"f{i}_{k}") * F.col(f"z{k}")
        points = points.withColumn(f"z{i}", rest / F.col(f"f{i}_{i}"))
    total = F.lit(0.0)
    for i in range(dims):
        total = total + F.col(f"z{i}") * F.col(f"z{i}")
    return points.withColumn("distance", total).drop(*[f"z{i}" for i in range(dims)])


def levels() -> list[Column]:
    """The groups a document belongs to: its source, its language and all."""
    return [F.to_json(F.struct(F.lit(1).alias("level"), "lang", "source")), F.to_json(F.struct(F.lit(2).alias("level"), "lang")),
            F.lit("all")]


def group_keys(points: DataFrame) -> DataFrame:
    """For each language and source, the group its documents are judged by: the
    first level with enough documents that pass the base rules."""
    own = points.groupBy("lang", "source").agg(F.count_if(~base_failed(F.col("c"))).alias("n"))
    by_lang = own.groupBy(F.col("lang").alias("lang_")).agg(F.sum("n").alias("n_lang"))
    source, language, everything = levels()
    return own.join(by_lang, F.col("lang").eqNullSafe(F.col("lang_"))).select(
        "lang", "source", F.when(F.col("n") >= MIN_GROUP, source).when(F.col("n_lang") >= MIN_GROUP, language)
        .otherwise(everything).alias("grp"))


def memberships(keys: DataFrame) -> DataFrame:
    """For each language and source, every group its documents help to estimate,
    less the groups that nothing is judged by."""
    return keys.select("lang", "source", F.explode(F.array(*levels())).alias("grp")).join(
        keys.select("grp").distinct(), "grp", "left_semi")


def join_groups(left: DataFrame, groups: DataFrame) -> DataFrame:
    g = groups.withColumnsRenamed({"lang": "lang_", "source": "source_"})
    return left.join(g, F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_")),
                     "left").drop("lang_", "source_")


def estimate(points: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimates for each language and source.

    ``points`` has ``lang, source, c, x*``; texts that fail the base rules do
    not take part, the others in the estimates of all their groups. Each
    concentration step keeps the documents closest to the current centre and
    estimates centre and covariance from them.
    """
    dims = len(FEATURES)
    keys = stored(group_keys(points), "quality-groups")
    kept = join_groups(points.where(~base_failed(F.col("c"))), memberships(keys)).select(
        "grp", *[f"x{k}" for k in range(dims)])
    floors = list(FEATURES.values())
    core = chi_square_limit(1 - CORE_SHARE, dims)
    widen = CORE_SHARE / (1 - chi_square_tail(core, dims + 2))
    middle = kept.groupBy("grp").agg(*[F.percentile_approx(f"x{k}", [0.5, 0.16, 0.84], 1000).alias(f"q{k}")
                                       for k in range(dims)])
    current = middle.select("grp", *[F.col(f"q{k}")[0].alias(f"m{k}") for k in range(dims)], *[
        (F.greatest(F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[1]) / 2, 2), F.lit(floors[i] ** 2)) if i == j
         else F.lit(0.0)).alias(f"s{i}_{j}") for i in range(dims) for j in range(i + 1)])
    for _ in range(STEPS):
        current = stored(factored(current, dims), "quality-estimate")
        near = with_distance(kept.join(current, "grp"), dims).select("grp", *[f"x{k}" for k in range(dims)], "distance")
        limit = stored(near.groupBy("grp").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")), "quality-limits")
        current = near.join(limit, "grp").where("distance <= limit").groupBy("grp").agg(
            *[F.avg(f"x{k}").alias(f"m{k}") for k in range(dims)],
            *[(F.covar_pop(f"x{i}", f"x{j}") * widen + F.lit(floors[i] ** 2 if i == j else 0.0)).alias(f"s{i}_{j}")
              for i in range(dims) for j in range(i + 1)])
    return keys.join(
        stored(factored(current, dims), "quality-estimate"), "grp", "left")


def judge(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds ``base_failed``, ``distance`` and ``kept`` to counted documents.

    ``kept`` is one condition on purpose: as a conjunction, a filter on it would
    be split and its first half would count each text again below the join.
    """
    dims = len(FEATURES)
    worse = sum((F.greatest((F.col(f"x{k}") - F.col(f"m{k}")) / F.sqrt(f"s{k}_{k}"), F.lit(0.0)) for k in (1, 2, 3)),
                F.abs((F.col("x0") - F.col("m0")) / F.sqrt("s0_0")))
    limit = chi_square_limit(TAIL, dims)
    failed = base_failed(F.col("c"))
    outlier = F.coalesce((F.col("distance") > limit) & (worse > math.sqrt(limit) / 2), F.lit(False))
    return with_distance(join_groups(points, estimates.drop("grp")), dims).withColumns(
        {"base_failed": failed, "kept": F.when(failed, F.lit(False)).otherwise(~outlier)})


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its id, the counts, the verdict and the distance."""
    points = stored(counted(docs).select(F.col("row.doc_id").alias("doc_id"), "lang", "source", "c",
                                         *[f"x{k}" for k in range(len(FEATURES))]), "quality-counts")
    return judge(points, estimate(points)).select("doc_id", *[F.col(f"c.{k}").alias(k) for k in COUNTS],
                                                  "base_failed", "kept", "distance")


def reject_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    points = counted(docs)
    narrow = stored(points.drop("row"), "quality-counts")
    return judge(points, estimate(narrow)).where("kept").select("row.*")
