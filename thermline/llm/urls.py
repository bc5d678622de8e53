"""Allowing or blocking URLs: host and path rules first, a character model for the rest.

URLs that a rule decides train two variable-order Markov models over characters,
one for allowed and one for blocked URLs. A URL without a rule goes to the side
whose model explains it better per character, past a threshold that is calibrated
on the rule-decided URLs. Everything is joins, aggregates and expressions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Characters of context plus the one predicted.
ORDER = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path`` prefixes) that fits, else null.

    A rule fits its own host and every subdomain, where the path starts with the
    rule's path.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        on_host = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(on_host & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def log_ratios(grams: DataFrame, strength: float) -> DataFrame:
    """Per character sequence, how much likelier its last character is when allowed.

    ``grams`` has ``gram``, ``allowed`` and ``blocked`` (counts). The probability
    after each context is smoothed towards the one after the context without its
    first character, as if that had been seen ``strength`` times.
    """
    totals = grams.agg(F.sum("allowed"), F.sum("blocked")).collect()[0]
    out = grams
    for k in range(1, ORDER + 1):
        ending = F.substring("gram", ORDER + 1 - k, k)
        context = F.substring("gram", ORDER + 1 - k, k - 1)
        for side, total in zip(("allowed", "blocked"), totals):
            seen = F.sum(side).over(Window.partitionBy(ending))
            after = F.sum(side).over(Window.partitionBy(context)) if k > 1 else F.lit(total or 0)
            lower = F.col(f"p_{side}") if k > 1 else F.lit(1 / 256)
            out = out.withColumn(f"p{k}_{side}", (seen + strength * lower) / (after + strength))
        out = out.withColumn("p_allowed", F.col(f"p{k}_allowed")).withColumn("p_blocked", F.col(f"p{k}_blocked"))
    return out.select("gram", (F.ln("p_allowed") - F.ln("p_blocked")).alias("ratio"))


def judge(pages: DataFrame, allow: Sequence[str], block: Sequence[str], strength: float = 4.0) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest fitting one, or
    null), ``verdict`` (``allow`` or ``block``) and ``score`` (mean log-likelihood
    difference per character; null for a URL without host and path). Without a
    rule, the score decides; a URL without a score is allowed, as is every URL
    while the rules decide no URL of one side. Repeated rows get equal verdicts.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    parsed = parsed.withColumn("allowed", F.col("rule").isin(list(allow)))
    address = F.concat("host", "path")

    # Each distinct address is modelled and scored once, with its number of rows.
    distinct = parsed.groupBy(address.alias("address"), "allowed").agg(F.count(F.lit(1)).alias("n"))
    chars = distinct.withColumn("chars", F.split(F.concat(F.lit("^" * (ORDER - 1)), "address"), ""))
    gram = F.transform(
        F.slice("chars", 1, F.length("address")),
        lambda c, i: F.concat(c, *[F.coalesce(F.get("chars", i + k), F.lit("")) for k in range(1, ORDER)]),
    )
    spelled = chars.select("address", "allowed", "n", F.explode(gram).alias("gram"))
    count = lambda side: F.sum(F.when(F.col("allowed") == side, F.col("n")).otherwise(0))
    model = log_ratios(spelled.groupBy("gram").agg(count(True).alias("allowed"), count(False).alias("blocked")), strength)
    scores = spelled.join(model, "gram").groupBy("address").agg(
        F.avg("ratio").alias("score"), F.first("allowed").alias("side"), F.first("n").alias("n")
    )

    # The threshold lies between the two sides' means, nearer to the narrower one.
    weighted = lambda side: F.when(F.col("side") == side, F.col("score"))
    fit = scores.agg(*[f(weighted(s)) for s in (True, False) for f in (F.avg, F.stddev_pop)]).collect()[0]
    threshold = float("-inf")
    if fit[0] is not None and fit[2] is not None:
        spread = fit[1] + fit[3]
        threshold = (fit[0] * fit[3] + fit[2] * fit[1]) / spread if spread > 0 else (fit[0] + fit[2]) / 2
    judged = parsed.join(scores.select("address", "score"), address == F.col("address"), "left")
    modelled = F.coalesce(F.col("score") >= threshold, F.lit(True))
    verdict = F.when(F.coalesce("allowed", modelled), "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
