"""Drawing the documents that look most like a target text.

Words and short runs of words fall into hashed buckets. A bucket's gain says how much
more common it is in the target than in the corpus; a document's weight is the mean gain
of its features. Random noise of the Gumbel distribution turns "highest scores first"
into sampling without replacement by importance.

Exact ranks come from parallel sorting by regular sampling: every task sorts its run of
documents, evenly spaced places of all runs give the splitters, each segment between two
splitters is merged in one task, and the segments' sizes, summed in order, complete the
ranks. No segment holds more than about twice its share, whatever the scores are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermline.llm.shared import saved

BUCKETS = 10_000
# Words kept with their bucket in each Python worker; the table starts afresh beyond it.
CACHED_WORDS = 1_000_000
# A-Z become a-z; other ASCII characters than letters and digits become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
# The most segments of a sort; the largest sample for the splitters is its square.
MOST_SEGMENTS = 1_000


class BucketOf(dict):
    """Buckets of features (UTF-8 bytes), worked out when first asked for."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        bucket = zlib.crc32(feature) % BUCKETS
        if len(feature) <= 64:
            self[feature] = bucket
        return bucket


def features(text: str | None, longest: int, bucket_of: BucketOf) -> tuple[np.ndarray, int]:
    """The buckets of all runs of 1 to ``longest`` words of ``text``, and its number of words."""
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    found = [bucket_of[w] for w in words]
    for size in range(2, longest + 1):
        found += [zlib.crc32(b" ".join(words[i : i + size])) % BUCKETS for i in range(len(words) - size + 1)]
    return np.array(found, "<u2"), len(words)


def bucketed(docs: DataFrame, longest: int) -> DataFrame:
    """``doc_id``, ``n_words`` and ``buckets`` (little-endian unsigned 16 bits each) of every text."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("buckets", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_of = BucketOf()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = [features(t, longest, bucket_of) for t in batch.column(1).to_pylist()]
                yield pa.record_batch([batch.column(0), [n for _, n in found], [b.tobytes() for b, _ in found]], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, n_words long, buckets binary")


def bucket_counts(bucketed_docs: DataFrame) -> np.ndarray:
    """How many features fall into each bucket. Every task sends one row per bucket it met."""
    schema = pa.schema([("bucket", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                total += np.bincount(np.frombuffer(data, "<u2"), minlength=BUCKETS)
        met = np.flatnonzero(total)
        yield pa.record_batch([met.astype(np.int32), total[met]], schema=schema)

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in bucketed_docs.select("buckets").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more common each bucket is in the target, rounded down."""
    share = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weighed(bucketed_docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(data, "<u2") for data in batch.column(2).to_pylist()]
            weight = [int(gain[b].sum()) // len(b) if len(b) else 0 for b in found]
            yield pa.record_batch([batch.column(0), batch.column(1), [len(b) for b in found], weight], schema=schema)

    return bucketed_docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


# What rows are sorted by: falling score, rising id with nulls last, and where a row stood before.
ORDER = ["down", "no_id", "id", "run", "place"]


def sorted_runs(rows: DataFrame) -> DataFrame:
    """``rows`` sorted within each task, with the columns of ORDER."""
    id_order = [F.col("doc_id").isNull().cast("long").alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id")]
    ordered = rows.select("*", (-F.col("score")).alias("down"), *id_order).sortWithinPartitions("down", "no_id", "id")
    names = [*rows.columns, *ORDER]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch.num_rows
            yield pa.record_batch([*batch.columns, pa.array(np.full(n, run)), pa.array(np.arange(place, place + n))], names=names)
            place += n

    return ordered.mapInArrow(number, ", ".join(f"{c} long" for c in names))


def splitters(runs: DataFrame, total: int, segments: int) -> np.ndarray:
    """Rows of ORDER that cut ``runs`` into about ``segments`` segments of like size."""
    step = max(total // segments**2, 1)
    sample = runs.where(F.col("place") % step == step // 2).select(ORDER)
    share = max(sample.count() // segments, 1)
    numbered = sample.withColumn("n", F.row_number().over(Window.orderBy(ORDER)))
    return np.array([r[:5] for r in numbered.where(F.col("n") % share == 0).collect()], np.int64).reshape(-1, 5)


def segmented(runs: DataFrame, cuts: np.ndarray) -> DataFrame:
    """``runs`` with the ``segment`` of every row: how many of ``cuts`` are at or before it."""
    names = [*runs.columns, "segment"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.concatenate([cuts, np.stack([batch.column(c).to_numpy() for c in ORDER], 1)])
            by_key = np.lexsort(keys.T[::-1])
            segment = np.empty(len(keys), np.int64)
            segment[by_key] = np.cumsum(by_key < len(cuts))
            yield pa.record_batch([*batch.columns, pa.array(segment[len(cuts) :])], names=names)

    return runs.mapInArrow(assign, ", ".join(f"{c} long" for c in names))


def ranked(rows: DataFrame, most: int, segment_rows: int = 1_000_000) -> DataFrame:
    """``rows`` (long columns, among them ``score`` and ``doc_id``) with ``rank``: 1, 2, 3, ... from the highest score.

    Equal scores go to the smaller ``doc_id``, a null one last. Ranks beyond ``most`` are
    null, and segments that lie wholly beyond it are not sorted.
    """
    runs = saved(sorted_runs(rows), "sorted-runs")
    total = runs.count()
    segments = min(max(-(-total // segment_rows), 1), MOST_SEGMENTS)
    cuts = splitters(runs, total, segments) if segments > 1 else np.empty((0, 5), np.int64)
    cut = saved(segmented(runs, cuts), "segments")
    # One row per segment, so small enough to broadcast.
    before = F.coalesce(F.sum("n").over(Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = cut.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).select("segment", before.alias("before"))
    placed = cut.join(F.broadcast(sizes), "segment")
    merged = F.row_number().over(Window.partitionBy("segment").orderBy(ORDER)) + F.col("before")
    drawn = placed.where(F.col("before") < most).withColumn("rank", merged)
    drawn = drawn.select(*rows.columns, F.when(F.col("rank") <= most, F.col("rank")).alias("rank"))
    return drawn.union(placed.where(F.col("before") >= most).select(*rows.columns, F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, by how much they look like the texts of ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored.
    Features are runs of 1 to ``longest`` words. Returns ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank`` (null if not drawn) of every document. Only documents
    of at least ``min_words`` words can be drawn, and the share is one of these. A null
    text has no words and weight 0. A null ``doc_id`` takes part under the noise of an
    empty one; rows that come twice are drawn one by one. With an empty target, words
    that are rare in the corpus weigh most.
    """
    known = saved(bucketed(docs, longest), "buckets")
    wanted = bucketed(target.select(F.lit(0).alias("doc_id"), "text"), longest)
    weights = weighed(known, gains(bucket_counts(known), bucket_counts(wanted)))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    scored = saved(weights.withColumn("score", F.col("weight") + gumbel), "scored")
    enough = scored.where(F.col("n_words") >= min_words)
    drawn = ranked(enough, enough.count() * percent // 100)
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
