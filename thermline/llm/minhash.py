"""Near-duplicate documents from weighted signatures of thrown darts.

Every shingle owns a region as wide as its weight, and random darts, fixed by the
shingle's hash, arrive in it over time. Each dart belongs to one coordinate of the
signature, which keeps its earliest dart: two documents agree on a coordinate with
the probability of their weighted similarity. A document of any size only sees as
many darts as its signature needs. Signatures are joined in bands, and every link is
confirmed on the documents' shingles. A small sketch of each document's shingles tells
most pairs apart before that, and never a pair that is a link.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermline.llm.shared import components, saved

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Bits of a sketch; sets that differ in many more shingles than this look alike to it.
SKETCH = 1024
# Documents signed together; their darts are in memory at once.
SIGNED_TOGETHER = 60
SIGNED = pa.schema([("doc_id", pa.int64()), ("bands", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int32())), ("sketch", pa.list_(pa.int64()))])


def mix(x: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit value for each input value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Values in (0, 1) from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def shingles(text: str, words: int, counted: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``words`` words, and their weights: 1, or how often they occur.

    A shorter text is one run.
    """
    import xxhash

    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in WORD.findall(text)], np.uint64)
    if not len(hashes):
        return hashes, np.empty(0)
    size = min(words, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(31) + hashes[i : i + len(runs)])
    found, times = np.unique(runs, return_counts=True)
    return found, times.astype(float) if counted else np.ones(len(found))


def throw(items: np.ndarray, weights: np.ndarray, owner: np.ndarray, until: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Earliest dart of each coordinate for every document: its value, and whether there is one.

    ``owner`` is each item's document and ``until`` each document's time limit. Weight
    is split into strips [0, 1), [1, 2), [2, 4), ... whose darts do not depend on the
    item's total weight, so documents with different weights share those they both reach.
    """
    strips = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    at = np.repeat(np.arange(len(items)), strips)
    strip = np.arange(len(at)) - np.repeat(np.cumsum(strips) - strips, strips)
    low = np.where(strip == 0, 0.0, 2.0 ** (strip - 1))
    width = np.maximum(low, 1.0)
    stream, time, thrown = mix(items[at] ^ mix(strip.astype(np.uint64))), np.zeros(len(at)), 0
    coordinate, when, value = [], [], []
    while len(at):
        # Few items are left in the end, with many darts each; these are thrown together.
        steps = max(1, min(64, 50_000 // len(at)))
        draw = mix(stream[:, None] + np.arange(thrown + 1, thrown + steps + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        wait = -np.log(uniform(draw)) / width[:, None]
        wait[:, 0] += time
        times = np.cumsum(wait, 1)
        alive = times < until[owner[at], None]
        dart = mix(draw ^ np.uint64(0xD6E8FEB86659FD93))
        hit = alive & (low[:, None] + uniform(dart) * width[:, None] < weights[at, None])
        own = dart[hit]
        coordinate.append(owner[at[np.nonzero(hit)[0]]] * size + (own % np.uint64(size)).astype(np.int64))
        when.append(times[hit])
        value.append(own)
        left = alive[:, -1]
        at, low, width, stream, time = at[left], low[left], width[left], stream[left], times[left, -1]
        thrown += steps
    coordinate, when, value = np.concatenate(coordinate), np.concatenate(when), np.concatenate(value)
    earliest = np.full(len(until) * size, np.inf)
    np.minimum.at(earliest, coordinate, when)
    first = when == earliest[coordinate]
    out, filled = np.zeros(len(until) * size, np.uint64), np.isfinite(earliest)
    out[coordinate[first]] = value[first]
    return out.reshape(-1, size), filled.reshape(-1, size).all(1)


def signatures(found: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """One row of ``size`` dart values per document with shingles (zeros for one without)."""
    total = np.array([w.sum() for _, w in found])
    until = (size * np.log(size) + 2 * size) / np.maximum(total, 1e-9)
    out = np.zeros((len(found), size), np.uint64)
    todo = np.flatnonzero(total > 0)
    while len(todo):
        items, weights = (np.concatenate([found[i][k] for i in todo]) for k in (0, 1))
        owner = np.repeat(np.arange(len(todo)), [len(found[i][0]) for i in todo])
        values, full = throw(items, weights, owner, until[todo], size)
        out[todo[full]] = values[full]
        todo = todo[~full]
        until[todo] *= 2
    return out


def signed(docs: DataFrame, bands: int, rows: int, words: int, counted: bool) -> DataFrame:
    """``doc_id``, ``bands`` (one hash per band), ``shingles`` (a set of hashes) and their ``sketch`` of documents with words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SIGNED_TOGETHER):
                batch = whole.slice(at, SIGNED_TOGETHER)
                found = [shingles(t or "", words, counted) for t in batch.column(1).to_pylist()]
                signature = signatures(found, bands * rows).reshape(len(found), bands, rows)
                keys = np.repeat(np.arange(bands, dtype=np.uint64)[None], len(found), 0)
                for r in range(rows):
                    keys = mix(keys * np.uint64(31) + signature[:, :, r])
                # An item of weight n stands for n members of a set.
                sets = [np.unique(mix(np.repeat(s, w.astype(int)) + number(w)).astype(np.uint32).view(np.int32)) for s, w in found]
                full = [i for i, (s, _) in enumerate(found) if len(s)]
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(full, pa.int64())), list(keys[full].view(np.int64)), [sets[i] for i in full], [sketch(sets[i]) for i in full]], schema=SIGNED
                )

    narrow = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return narrow.mapInArrow(sign, "doc_id long, bands array<long>, shingles array<int>, sketch array<long>")


def sketch(members: np.ndarray) -> np.ndarray:
    """For each of SKETCH classes of hashes, whether an odd number of ``members`` is in it, as bits."""
    odd = np.bincount(members & (SKETCH - 1), minlength=SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_link(one: Column, two: Column, similarity: float) -> Column:
    """False only for sets (``size``, ``sketch``) whose Jaccard similarity is below ``similarity``.

    A member of one set alone changes one bit, so sets differ in at least as many members
    as their sketches in bits.
    """
    bits = sum((F.bit_count(one["sketch"][i].bitwiseXOR(two["sketch"][i])) for i in range(SKETCH // 64)), F.lit(0))
    return bits <= (one["size"] + two["size"]) * (1 - similarity) / (1 + similarity) + 1e-6


def number(weights: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each unit of every weight."""
    times = weights.astype(np.int64)
    return (np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)).astype(np.uint64)


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, bands: int = 40, rows: int = 7, words: int = 5, counted: bool = False
) -> DataFrame:
    """The class of every document in ``docs`` (``doc_id``, ``text``).

    Documents are linked where the Jaccard similarity of their runs of ``words`` words is
    at least ``similarity`` (with ``counted``, repeated runs count as often as they
    occur); classes are the connected groups. Returns ``doc_id``, ``class_id`` (the
    smallest id of the class) and ``kept`` (true for that document). A null text, or one
    without words, is in a class of its own; rows repeated under one id come out once each.
    A row without an id is compared with none: it is kept, with a null ``class_id``.

    With the default bands, two documents at 0.8 miss each other with probability 8e-5.
    Documents with the same runs are one to the search, so a group of copies costs as much
    as its different texts. In each band's bucket the members meet a few pivots, not each other. A pivot has then
    met everyone and leaves; the bucket goes on with more pivots while documents of
    different classes are left in it. Two of them are compared unless their classes have
    joined before, or their sketches differ too much for a link.
    """
    content = F.struct(F.xxhash64("shingles").alias("one"), F.xxhash64("bands").alias("two"))
    known = saved(signed(docs, bands, rows, words, counted).withColumn("content", content), "signatures")
    # One text stands for an id, and the smallest id for all documents with the same runs.
    single = known.groupBy("doc_id").agg(F.min("content").alias("content"))
    first = single.groupBy("content").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = saved(single.join(first.where("copies > 1"), "content").where("doc_id <> first").select("doc_id", "first"), "copies")
    known = known.join(copies, "doc_id", "left_anti")
    each = known.select("doc_id", F.explode("bands").alias("band"))
    full = each.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("band")
    buckets = saved(each.join(full, "band").withColumn("class_id", F.col("doc_id")), "buckets")
    # Only documents that share a bucket go on; most of a corpus stays behind here.
    classes = saved(buckets.select("doc_id", "class_id").distinct(), "classes")
    sets = saved(known.join(classes, "doc_id", "left_semi").select("doc_id", "shingles", "sketch").dropDuplicates(["doc_id"]), "sets")
    marks = sets.select("doc_id", F.struct(F.size("shingles").alias("size"), "sketch").alias("mark"))
    turn = 0
    while not buckets.isEmpty():
        # Four times the pivots each turn: a bucket of many different documents takes few turns.
        order = F.xxhash64(F.lit(turn), "doc_id")
        member = F.struct(order.alias("h"), F.col("doc_id").alias("pivot"), F.col("class_id").alias("other"), *([F.col("mark").alias("at")] if turn else []))
        pivots = buckets.groupBy("band", F.pmod(order, F.lit(4**turn)).alias("part")).agg(F.min(member).alias("p"))
        pivots = saved(pivots.select("band", "p.*").drop("h"), "pivots")
        one, two = F.struct("doc_id", "class_id"), F.struct(F.col("pivot").alias("doc_id"), F.col("other").alias("class_id"))
        # The first turn meets one pivot per bucket; only buckets that go on need sketches.
        near = may_link(F.col("mark"), F.col("at"), similarity) if turn else F.lit(True)
        pairs = buckets.join(pivots, "band").where(near & (F.col("class_id") != F.col("other"))).select(F.least(one, two).alias("x"), F.greatest(one, two).alias("y")).distinct()
        side = lambda name: sets.select(F.col("doc_id").alias(f"{name}_id"), F.col("shingles").alias(f"{name}_set"))
        compared = pairs.join(side("x"), F.col("x.doc_id") == F.col("x_id")).join(side("y"), F.col("y.doc_id") == F.col("y_id"))
        both = F.size(F.array_intersect("x_set", "y_set"))
        alike = compared.where(both >= similarity * (F.size("x_set") + F.size("y_set") - both))
        links = saved(alike.select(F.col("x.class_id").alias("a"), F.col("y.class_id").alias("b")).distinct(), "links")
        buckets = buckets.join(pivots.select("band", F.col("pivot").alias("doc_id")), ["band", "doc_id"], "left_anti")
        if not links.isEmpty():
            # New links join classes, so each turn works on a smaller graph.
            joined = saved(components(links), "joined")
            renamed = lambda df: df.join(joined, F.col("class_id") == F.col("node"), "left").withColumn("class_id", F.coalesce("component", "class_id")).drop("node", "component")
            classes, buckets = saved(renamed(classes), "classes"), saved(renamed(buckets), "buckets")
        mixed = buckets.groupBy("band").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b")).where("a < b").select("band")
        buckets = buckets.join(mixed, "band", "left_semi")
        buckets = saved(buckets if turn else buckets.join(marks, "doc_id"), "buckets")
        turn += 1
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(copies, "doc_id", "left")
    found = found.withColumn("first", F.coalesce("first", "doc_id")).join(classes.withColumnRenamed("doc_id", "first"), "first", "left")
    found = found.select("doc_id", F.coalesce("class_id", "first").alias("class_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))
