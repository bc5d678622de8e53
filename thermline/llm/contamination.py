"""Benchmark passages in documents: a set join of item windows with documents.

Every item is cut into windows of ``window`` words, and a document is contaminated by
an item if it holds one of its windows. A window is a set of shingles (runs of a few
words), all of which a document must hold, so a single one is enough to find the
candidates: the window's rarest shingle over all documents. Its place in the window says
where the window would have to begin, which rules out places before a document's first
word or too close to its last. What is left is compared word for word.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermline.llm.shared import lower_ascii, saved

# ASCII characters that separate words, once A-Z are lower case; all other characters belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 5
# The most item shingles sent to every executor (16 bytes each); more are joined by a shuffle.
BROADCAST_SHINGLES = 4_000_000


def words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case (none for null)."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def runs(tokens: str, size: int) -> Column:
    """A hash of the ``size`` words from each word of ``tokens`` on (fewer at the end)."""
    return F.transform(tokens, lambda word, i: F.xxhash64(word, *[F.get(F.col(tokens), i + k) for k in range(1, size)]))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Each different window once: ``window_id``, ``tokens``, ``size`` and ``items``, the sorted ids of its items."""
    split = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("all"))
    last = F.greatest(F.size("all") - window, F.lit(0))
    cut = split.where(F.size("all") > 0).select("item", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("all", i + 1, window))).alias("tokens"))
    each = cut.groupBy("tokens").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return each.select(F.monotonically_increasing_id().alias("window_id"), "tokens", F.size("tokens").alias("size"), "items")


def covered(hits: Column) -> Column:
    """How many words the ``hits`` (structs of ``start`` and ``size``, sorted) cover together."""
    state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(s: Column, hit: Column) -> Column:
        end = hit["start"] + hit["size"]
        return F.struct((s["n"] + F.greatest(end - F.greatest(hit["start"], s["reach"]), F.lit(0))).alias("n"), F.greatest(end, s["reach"]).alias("reach"))

    return F.aggregate(hits, state, add, lambda s: s["n"])


def item_shingles(windows: DataFrame, sizes: list[int]) -> DataFrame:
    """``window_id``, ``offset`` and ``shingle`` for every place of every window."""
    cut = lambda k: windows.where(F.least("size", F.lit(SHINGLE)) == k).select(
        "window_id", F.posexplode(F.slice(runs("tokens", k), 1, F.col("size") - k + 1)).alias("offset", "shingle")
    )
    return functools.reduce(DataFrame.union, [cut(k) for k in sizes])


def shingles_found(docs: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """Where ``docs`` hold one of ``shingles``, and one row with place -1 for each document."""
    wanted = shingles.select("shingle", F.lit(True).alias("known")).distinct()
    if wanted.count() <= BROADCAST_SHINGLES:
        wanted = F.broadcast(wanted)
    # A random value keeps the documents' own rows apart where the join is a shuffle.
    own = F.array(F.xxhash64(F.lit(2), "doc_id", "text_key"))
    # Lists are made before they are exploded, so that no row carries a document's words. The
    # outer form keeps Spark from making every list a second time to see whether it is empty.
    docs = docs.select("doc_id", "text_key", words(F.col("text")).alias("tokens"))
    lists = docs.select("doc_id", "text_key", F.size("tokens").alias("n_words"), F.concat(own, *[runs("tokens", k) for k in sizes]).alias("shingles"))
    every = lists.select("doc_id", "text_key", "n_words", F.posexplode_outer("shingles").alias("at", "shingle"))
    # The lists of all shingle sizes follow one another, each with a value for every word.
    place = F.when(F.col("at") == 0, -1).otherwise((F.col("at") - 1) % F.greatest("n_words", F.lit(1)))
    return every.join(wanted, "shingle", "left").where("known or at = 0").select("doc_id", "text_key", "n_words", place.alias("place"), "shingle")


def contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """What every document of ``docs`` (``doc_id``, ``text``) holds of ``items`` (``item_id``, ``text``).

    An item of fewer than ``window`` words is one window; one without words is nowhere.
    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of a window) and ``items``, the ids of all items found, as sorted strings.
    A null text has no words, a null ``item_id`` counts as an empty one, and rows that come
    twice are judged once each. Other columns are ignored.
    """
    # Two rows with the same id and text have the same result, so they share a key.
    docs = docs.select("doc_id", F.xxhash64(F.lit(1), "text").alias("text_key"), "text")
    windows = saved(item_windows(items, window), "item-windows")
    # Items shorter than a shingle need shingles of their own length.
    sizes = sorted(r[0] for r in windows.select(F.least("size", F.lit(SHINGLE))).distinct().collect()) or [SHINGLE]
    shingles = saved(item_shingles(windows, sizes), "item-shingles")
    found = saved(shingles_found(docs, shingles, sizes), "shingles-found")

    held = found.where("place >= 0")
    often = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")
    rarest = shingles.join(often, "shingle", "left").groupBy("window_id").agg(F.min(rarity).alias("r"))
    # A window with a shingle that no document holds is nowhere.
    prefix = windows.join(rarest.where("r.n > 0"), "window_id").select("window_id", "tokens", "size", "r.offset", "r.shingle")
    start = F.col("place") - F.col("offset")
    fits = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    candidate = F.struct(start.alias("start"), "size", "window_id", F.col("tokens").alias("expected"))
    candidates = held.join(prefix, "shingle").where(fits).groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(candidate)).alias("candidates"))

    exact = F.filter("candidates", lambda c: F.slice("tokens", c["start"] + 1, c["size"]) == c["expected"])
    hits = same_text(docs, candidates, "inner").select("doc_id", "text_key", "candidates", words(F.col("text")).alias("tokens"))
    hits = hits.select("doc_id", "text_key", exact.alias("hits"))
    hits = hits.select("doc_id", "text_key", covered(F.col("hits")).alias("n_hit"), F.explode_outer(F.array_distinct("hits.window_id")).alias("window_id"))
    names = hits.join(windows.select("window_id", "items"), "window_id").groupBy("doc_id", "text_key")
    result = names.agg(F.max("n_hit").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    rows = same_text(found.where("place = -1"), result, "left")
    return rows.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def same_text(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``rows`` with the columns of ``found`` for the same document; a null id is an id like others."""
    other = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    return rows.join(other, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), how)
