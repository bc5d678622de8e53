"""Sampling documents so that their tokens meet target shares.

Token weights are raked to the target shares of several margins at once (for
example source, language and topic) by iterative proportional fitting on the
table of margin combinations. The fitted weight of a combination is the
probability with which each of its documents is kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermline.llm.shared import saved

# Shares by value, or an exponent that flattens the present shares (0: equal, 1: as they are).
Target = Mapping[str, float] | float


def goal(margin: str, target: Target) -> Column:
    """Unscaled target of the value of ``margin``, spread over its cells by tokens."""
    total = F.sum("tokens").over(Window.partitionBy(margin))
    if isinstance(target, Mapping):
        # Values without a share of their own divide the rest by their tokens.
        share = F.coalesce(*[F.when(F.col(margin) == v, F.lit(float(s))) for v, s in target.items()], F.lit(-1.0))
        return F.when(total > 0, share * F.col("tokens") / total)
    return F.when(total > 0, F.pow(total, F.lit(target)) * F.col("tokens") / total)


def probabilities(
    cells: DataFrame, targets: Mapping[str, Target], keep: float, sweeps: int = 60, tolerance: float = 1e-3
) -> DataFrame:
    """Keeping probability (``p``) of every cell (the margins and ``tokens``).

    Each sweep scales the weights to every margin in turn, never above 1, until no
    weight moves by more than ``tolerance`` or ``sweeps`` are done. Targets that the
    corpus cannot meet are approached as far as its tokens allow.
    """
    goals = cells
    for margin, target in targets.items():
        goals = goals.withColumn(f"goal_{margin}", goal(margin, target))
    rest = {m: F.sum(F.when(F.col(f"goal_{m}") < 0, F.col("tokens"))) for m in targets}
    given = {m: F.sum(F.when(F.col(f"goal_{m}") > 0, F.col(f"goal_{m}"))) for m in targets}
    sums = goals.agg(F.sum("tokens").alias("all"), *[rest[m].alias(f"rest_{m}") for m in targets], *[given[m].alias(f"given_{m}") for m in targets])
    s = sums.collect()[0]
    budget = keep * (s["all"] or 0)
    for m in targets:
        listed, others = s[f"given_{m}"] or 0.0, s[f"rest_{m}"] or 0.0
        free = max(0.0, 1 - listed) if others else 0.0
        scale = budget / ((listed + free) or 1.0)
        g = F.col(f"goal_{m}")
        goals = goals.withColumn(f"goal_{m}", scale * F.when(g < 0, F.lit(free / (others or 1.0)) * F.col("tokens")).otherwise(g))
    fitted = saved(goals.withColumn("p", F.lit(float(keep))), "mix")
    for _ in range(0, sweeps, 2):
        new = fitted.withColumn("before", F.col("p"))
        for m in [*targets] * 2:
            w = Window.partitionBy(m)
            have = F.sum(F.col("p") * F.col("tokens")).over(w)
            new = new.withColumn("p", F.when(have > 0, F.least(F.lit(1.0), F.col("p") * F.sum(f"goal_{m}").over(w) / have)).otherwise(F.col("p")))
        new = saved(new, "mix")
        moved = new.agg(F.max(F.abs(F.col("p") - F.col("before")))).collect()[0][0]
        fitted = new.drop("before")
        if moved is None or moved <= tolerance:
            break
    return fitted.select(*targets, "p")


def sample(
    docs: DataFrame, margins: Mapping[str, Column], targets: Mapping[str, Target], keep: float = 0.5, seed: int = 0
) -> DataFrame:
    """The sampled rows of ``docs`` (``doc_id``, ``text``) as ``row``, with ``tokens`` and ``p``.

    ``margins`` names the columns to balance and ``targets`` their shares of the
    tokens (words here); about ``keep`` of all tokens stay. A null margin is a value
    of its own. Whether a document stays depends only on its id, its probability and
    ``seed``, so repeated rows stay or go together. Documents without words weigh
    nothing and are kept with the probability of their cell.
    """
    words = F.regexp_count(F.coalesce(F.col("row.text"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    named = docs.select(*[F.coalesce(c.cast("string"), F.lit("(none)")).alias(m) for m, c in margins.items()], F.struct("*").alias("row"))
    cells = saved(named.groupBy(*margins).agg(F.sum(words).alias("tokens")), "mix")
    # A hash as a number from 0 to 1.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id"), 11) / float(1 << 53)
    fitted = probabilities(cells, targets, keep)
    return named.join(fitted, [*margins]).where(draw < F.col("p")).select("row", words.alias("tokens"), *margins, "p")


def genre(text: Column) -> Column:
    """A coarse topic from a text's form: tables, notices or prose."""
    return (
        F.when(F.regexp_count(text, F.lit(r" \| ")) * 50 > F.length(text), "table")
        .when(text.rlike(r"(?i)licen[cs]e|copyright|all rights reserved"), "notice")
        .otherwise("prose")
    )
