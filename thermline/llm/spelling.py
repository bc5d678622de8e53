"""Grouping rare spellings with the common word they differ from by one letter.

Two words one edit apart are found through pairs of letters. Pairs are ordered by how
few words have them, and a word's first pairs in that order are its prefix. Two of these
that do not overlap are its pivots, chosen by dynamic programming for the fewest words
to look at. One edit spares a pivot at least, so it is in the other word's prefix as well.

Positions narrow this down. A cut between the pivots has the edit on one side and a
whole pivot, with all letters around it, on the other. Half of the side with the edit is
the same in both words, too. Words meet by all letters that they must share this way, and
every pair that met is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermline.llm.shared import lower_ascii, saved

LETTERS = r"[^A-Za-zÀ-ÿ]+"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run`` for every run of Latin letters in a text, with A-Z in lower case."""
    found = docs.select("doc_id", F.split(lower_ascii(F.col("text")), LETTERS).alias("runs"))
    return found.select("doc_id", F.explode_outer("runs").alias("run")).where("run <> ''")


def pivots(prefix: Column) -> Column:
    """The two pairs of ``prefix`` (structs of ``n``, ``gram``, ``at``) that do not overlap and have the smallest sum of ``n``.

    Pairs are taken from left to right. Of those that end before the current one, only the
    best has to be remembered.
    """
    kind = "struct<n:bigint,gram:string,at:int>"
    none = F.lit(None)
    start = F.struct(none.cast(kind).alias("best"), none.cast(kind).alias("last"), none.cast(f"struct<n:bigint,left:int,right:int>").alias("pair"))

    def step(s: Column, g: Column) -> Column:
        apart = s["last"]["at"] <= g["at"] - 2
        best = F.when(apart, F.least(s["best"], s["last"])).otherwise(s["best"])
        pair = F.when(best.isNotNull(), F.struct((best["n"] + g["n"]).alias("n"), best["at"].alias("left"), g["at"].alias("right")))
        return F.struct(F.least(s["best"], s["last"]).alias("best"), g.alias("last"), F.least(s["pair"], pair).alias("pair"))

    return F.aggregate(F.array_sort(prefix, lambda a, b: a["at"] - b["at"]), start, step, lambda s: s["pair"])


def shared_letters(first: Column, last: Column) -> Column:
    """A hash of the ``first`` and the ``last`` letters of ``word``, and of how many these are."""
    first, last = first.cast("int"), last.cast("int")
    word = F.col("word")
    return F.xxhash64(first, F.substring(word, F.lit(1), first), last, F.substring(word, F.length(word) - last + 1, last))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of different words of ``vocabulary`` (``word``) exactly one edit apart.

    Words need four letters at least: a shorter one may have no pivot that an edit spares.
    """
    grams = vocabulary.select("word", F.posexplode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))).alias("at", "gram"))
    rarity = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    ordered = grams.join(rarity, "gram").groupBy("word").agg(F.array_sort(F.collect_list(F.struct("n", "gram", "at"))).alias("grams"))
    # The first three pairs, and all that are the same as the third.
    third = F.col("grams")[2]
    bound = F.struct(third["n"].alias("n"), third["gram"].alias("gram"))
    prefix = F.filter("grams", lambda g: F.struct(g["n"].alias("n"), g["gram"].alias("gram")) <= bound)
    known = saved(ordered.select("word", bound.alias("bound"), prefix.alias("prefix"), pivots(prefix).alias("pivots")), "pivots")

    length, left, right = F.length("word"), F.col("pivots.left"), F.col("pivots.right")
    cut = F.least(F.greatest(F.floor(length / 2).cast("int"), left + 2), right)
    rest = length - cut
    shared = [
        shared_letters(cut + F.floor(rest / 2), F.lit(0)),
        shared_letters(cut, F.ceil(rest / 2)),
        shared_letters(F.lit(0), length - cut + F.floor(cut / 2)),
        shared_letters(F.ceil(cut / 2), length - cut),
    ]
    by_pivot = known.select("word", "bound", F.explode(F.array(*shared)).alias("place"))
    # The other word does not know the cut or the length, so it offers every cut beside one of
    # its prefix's pairs, and the halves of sides one letter shorter, as long and one longer.
    begins = F.sequence(F.array_min("prefix.at") + 2, length)
    ends = F.sequence(length - F.array_max("prefix.at"), length)
    beside = lambda m, more: F.floor((length - m) / 2) + more
    offers = [
        F.transform(begins, lambda m: shared_letters(m, F.lit(0))),
        F.transform(begins, lambda m: shared_letters(m, beside(m, 0))),
        F.transform(begins, lambda m: shared_letters(m, beside(m, 1))),
        F.transform(ends, lambda m: shared_letters(F.lit(0), m)),
        F.transform(ends, lambda m: shared_letters(beside(m, 0), m)),
        F.transform(ends, lambda m: shared_letters(beside(m, 1), m)),
    ]
    offered = F.array_distinct(F.concat(*offers))
    by_prefix = known.select(F.col("word").alias("other"), F.col("bound").alias("other_bound"), F.explode_outer(offered).alias("place"))
    # The word whose prefix ends first finds the other one.
    met = by_pivot.join(by_prefix, "place").where((F.col("bound") <= F.col("other_bound")) & (F.levenshtein("word", "other", 1) == 1))
    return met.select(F.least("word", "other").alias("a"), F.greatest("word", "other").alias("b")).distinct()


def variants(vocabulary: DataFrame, ratio: int = 10) -> DataFrame:
    """The common form of every word in ``vocabulary`` (``word``, ``n``: how often it occurs; words once each).

    Near words differ by one inserted, deleted or replaced letter. A word's ``form`` is its
    most frequent near word (ties: the first in code-point order) if that is at least
    ``ratio`` times as frequent, else null; ``root`` is where following the forms ends.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Null words are left
    out, and words of fewer than four letters stand alone.
    """
    words = saved(vocabulary.where("word is not null").select("word", F.col("n").cast("long")), "vocabulary")
    pairs = saved(near_words(words.where(F.length("word") >= 4)), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = both.join(other, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    joined = words.join(best, "word", "left")
    common = -F.col("best.n") >= ratio * F.col("n")
    judged = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"))
    judged = saved(judged, "forms")

    # Every pass doubles how far a word has followed its forms.
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = saved(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
