"""Learned decision lists: ordered, readable threshold rules that reject documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.llm.storage import stored

#: Thresholds that are tried for each feature: this many quantiles of the labelled rows.
CUTS = 64


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` if ``above``, else ``feature < threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    return reduce(Column.__and__, (c.column() for c in rule), F.lit(True))


def learn_rules(
    labelled: DataFrame,
    features: list[str],
    max_rules: int = 12,
    max_conditions: int = 3,
    min_precision: float = 0.9,
    min_share: float = 0.002,
) -> list[Rule]:
    """Rules for rows of class ``bad``, in the order in which they apply.

    ``labelled`` has a ``key``, a boolean ``bad`` and the features, which are never null.
    By sequential covering: a rule grows on two thirds of the rows by the condition that
    gains most information, is cut back to its best beginning on the other third, and then
    takes the rows it covers away from the following rules.  Learning ends with the first
    rule that is wrong too often on that third or covers less than ``min_share`` of it.

    Every step counts over all labelled rows in Spark; only counts by threshold come back.
    """
    rows = stored(labelled.select(F.pmod(F.xxhash64("key"), F.lit(3)).alias("fold"), "bad", *features))
    shares = [i / CUTS for i in range(1, CUTS)]
    quantiles = rows.select(*(F.percentile_approx(f, shares, 10_000).alias(f) for f in features)).first()
    cuts = {f: sorted(set(quantiles[f] or [])) for f in features}
    least = max(5, min_share * rows.where("fold = 0").count())
    rules: list[Rule] = []
    left = rows
    while len(rules) < max_rules:
        rule = _grow(left.where("fold > 0"), cuts, max_conditions)
        rule, wins, size = _prune(left.where("fold = 0"), rule)
        if wins < least or wins < min_precision * size:
            break
        rules.append(rule)
        left = left.where(~holds(rule))
    return rules


def _step(feature: str, thresholds: list[float]) -> Column:
    """The feature's name and how many thresholds its value has reached."""
    reached = F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t <= F.col(feature)))
    return F.struct(F.lit(feature).alias("feature"), reached.alias("step"))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the condition of most gain until no good row is left or nothing helps."""
    steps = [_step(f, thresholds) for f, thresholds in cuts.items() if thresholds]
    rule: Rule = ()
    while steps and len(rule) < max_conditions:
        counts = (
            rows.where(holds(rule))
            .select("bad", F.explode(F.array(*steps)).alias("s"))
            .groupBy("s")
            .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
            .collect()
        )
        table = {(r["s"]["feature"], r["s"]["step"]): (r["bad"], r["good"]) for r in counts}
        best = max((c for f, t in cuts.items() for c in _candidates(f, t, table)), key=lambda c: c[0], default=(0, None))
        if best[0] <= 0:
            break
        rule = (*rule, best[1])
    return rule


def _candidates(feature: str, thresholds: list[float], table: dict) -> Iterator[tuple[float, Condition]]:
    """Both conditions at each threshold, with the information that each would gain."""
    steps = [table.get((feature, i), (0, 0)) for i in range(len(thresholds) + 1)]
    bad, good = (sum(s[i] for s in steps) for i in (0, 1))
    below = (0, 0)
    for step, threshold in zip(steps, thresholds, strict=False):
        below = (below[0] + step[0], below[1] + step[1])
        for above, (b, g) in ((True, (bad - below[0], good - below[1])), (False, below)):
            if b:
                yield b * (log2(b / (b + g)) - log2(bad / (bad + good))), Condition(feature, above, threshold)


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The beginning of a rule that is right most often on ``rows``, with its right and all cases."""
    if not rule:
        return (), 0, 0
    sizes = range(1, len(rule) + 1)
    counts = rows.select(
        *(F.count_if(holds(rule[:n]) & F.col("bad")).alias(f"bad_{n}") for n in sizes),
        *(F.count_if(holds(rule[:n])).alias(f"all_{n}") for n in sizes),
    ).first()
    found = {n: (counts[f"bad_{n}"], counts[f"all_{n}"]) for n in sizes}
    best = max(sizes, key=lambda n: ((found[n][0] + 1) / (found[n][1] + 2), -n))
    return rule[:best], *found[best]


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that a row meets, or null: the list as one conditional expression."""
    decision = F.lit(None).cast("string")
    for rule in reversed(rules):
        decision = F.when(holds(rule), " and ".join(map(str, rule))).otherwise(decision)
    return decision
