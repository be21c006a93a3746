"""What each filter of a cleaning pipeline really removes, in every order.

Filters overlap: what one removes, another would often have removed too, so
the share a filter gets depends on its place in the order. This audit counts,
per source and for every order of the filters, what each step keeps, removes
and costs in good documents.

No order is run over the documents. One pass finds the filters that each
document fails, and the documents are counted by source and set of failures.
Each source's counts become a decision diagram: a level per filter, branches for
passing and failing it, and at each node the number of documents that get there.
The path on which every filter is passed holds the steps of an order. Swapping
two adjacent levels changes only the nodes of those levels, and a chain of
such swaps leads through all orders.

The filters: A under 50 words; B under 65 % distinct words; C over 5 % capital
letters A-Z; D any of ``#$%&*|``; E same text as a document with a smaller id.

Defined cases: null texts are empty and equal each other; a null source is the
empty string; documents without an id, and all that share the smallest id of a
text, pass E; of repeated label rows, any mark counts; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import let, stored, words

FILTERS = "ABCDE"
MIN_WORDS = 50
DISTINCT_PERCENT = 65
CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"
#: What is counted in every node: documents, good ones, toxic ones.
COUNTS = ["n", "good", "toxic"]
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")

Weight = tuple[int, ...]


def text_failures(text: Column) -> Column:
    """Which of the filters A to D a text fails: ``true`` for each failure."""
    few = let(words(text), lambda w: let(F.size(w), lambda n: F.array(
        n < MIN_WORDS, 100 * F.size(F.array_distinct(w)) < DISTINCT_PERCENT * n)))
    return F.concat(few, F.array(
        100 * F.regexp_count(text, F.lit("[A-Z]")) > CAPITALS_PERCENT * F.length(text), text.rlike(SYMBOLS)))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failures, n, good, toxic``: documents by source and by the
    filters they fail, written as their letters."""
    text = F.coalesce("text", F.lit(""))
    facts = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(text).alias("fails"),
                               F.unhex(F.sha2(text, 256)).alias("digest")), "filter-failures")
    first = facts.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.lit(True).alias("first"))
    marks = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))])
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    letters = F.concat(*[F.when(failed, name).otherwise("") for name, failed in
                         zip(FILTERS, [*[F.col("fails")[i] for i in range(4)], copy])])
    return (facts.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .groupBy("part", letters.alias("failures"))
            .agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]))


class Node:
    """Documents that agree on the filters above, and those of them that pass
    and that fail the next filter."""

    __slots__ = ("weight", "passed", "failed")

    def __init__(self, weight: Weight, passed: Node | None = None, failed: Node | None = None):
        self.weight, self.passed, self.failed = weight, passed, failed


class FailureDiagram:
    """Documents counted by the filters they fail, one level per filter. Equal
    parts of a level are one node."""

    def __init__(self, counts: dict[str, Weight], filters: str):
        self.order = list(filters)
        leaves: dict[Weight, Node] = {}
        sets = [""]
        for name in filters:
            sets = [s + end for s in sets for end in ("", name)]
        nothing = (0,) * len(next(iter(counts.values())))
        row = [leaves.setdefault(w, Node(w)) for w in (counts.get(s, nothing) for s in sets)]
        self.levels: list[list[Node]] = []
        while len(row) > 1:
            shared: dict[tuple[int, int], Node] = {}
            row = [self._node(shared, a, b) for a, b in zip(row[::2], row[1::2])]
            self.levels.insert(0, list(shared.values()))

    @staticmethod
    def _node(shared: dict[tuple[int, int], Node], passed: Node, failed: Node) -> Node:
        key = id(passed), id(failed)
        if key not in shared:
            shared[key] = Node(tuple(a + b for a, b in zip(passed.weight, failed.weight)), passed, failed)
        return shared[key]

    def swap(self, level: int) -> None:
        """Exchanges the filters of a level and the one below it."""
        shared: dict[tuple[int, int], Node] = {}
        for node in self.levels[level]:
            a, b = node.passed, node.failed
            node.passed = self._node(shared, a.passed, b.passed)
            node.failed = self._node(shared, a.failed, b.failed)
        self.levels[level + 1] = list(shared.values())
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, Weight, Weight]]:
        """Filter, kept and removed documents of each step in this order."""
        node = self.levels[0][0]
        for name in self.order:
            yield name, node.passed.weight, node.failed.weight
            node = node.passed


def swaps_through_all(n: int) -> Iterator[int]:
    """Places of adjacent swaps that lead through every order of ``n`` things:
    the last thing travels to the front and back between swaps of the others."""
    if n > 1:
        for turn, place in enumerate([*swaps_through_all(n - 1), None]):
            yield from range(n - 1) if turn % 2 else range(n - 2, -1, -1)
            if place is not None:
                yield place + 1 - turn % 2


def all_orders(counts: dict[str, Weight], filters: str = FILTERS) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley) for every step of every order."""
    diagram = FailureDiagram(counts, filters)
    found = [(list(diagram.order), list(diagram.steps()))]
    for place in swaps_through_all(len(filters)):
        diagram.swap(place)
        found.append((list(diagram.order), list(diagram.steps())))
    failing = {order[0]: steps[0][2][0] for order, steps in found}
    alone = {order[-1]: steps[-1][2][0] for order, steps in found}
    shares = dict.fromkeys(filters, 0)
    for _, steps in found:
        for name, _, removed in steps:
            shares[name] += removed[0]
    return [("".join(order), i + 1, kept[0], removed[0], failing[name] - removed[0], alone[name], removed[1], removed[2],
             shares[name]) for order, steps in found for i, (name, kept, removed) in enumerate(steps)]


def audit_filters(counts: DataFrame) -> DataFrame:
    """Every step of every order, per part, from ``failure_counts``."""

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counted = {r.failures: tuple(int(getattr(r, c)) for c in COUNTS) for r in rows.itertuples()}
        return pd.DataFrame([(key[0], *step) for step in all_orders(counted)], columns=[c.split()[0] for c in STEPS.split(", ")])

    return counts.groupBy("part").applyInPandas(audit, STEPS)
