"""Removing long byte strings that occur more than once in a corpus.

A suffix array would bring every repeated string together by sorting all
suffixes. Here only some suffixes are sorted and the order of the rest is induced
from them, with common-prefix lengths carried along:

1. Each window of ``length`` bytes picks an anchor, the position in it with the
   smallest hash of the next few bytes. Equal windows pick equal anchors, and
   neighbouring windows mostly share one, so a text becomes a few pieces, each
   with an anchor and all windows that picked it.
2. Windows can only be equal if their anchors are, so pieces meet by anchor. Pieces
   with equal bytes fold into one row before any text moves.
3. Where different pieces share an anchor, their suffixes from the anchor and their
   reversed prefixes before it are sorted, with the common length of neighbours.
   These two orders decide for every window whether an equal one exists.

Spark's shuffles and sorts hold the suffixes on disk, so no shard has to fit into
memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermline.llm.shared import saved

# Bytes that an anchor's hash covers (a power of two).
ANCHOR = 32
# Windows looked at together; bounds memory for very long texts.
STRETCH = 1 << 20
# Different pieces of one anchor that are sorted in one task; beyond it, windows are counted one by one.
LARGEST_GROUP = 20_000
# Rows sorted together in a task.
BATCH = 10_000

PIECES = pa.schema([("key", pa.int64()), ("anchor", pa.int64()), ("start", pa.int64()), ("windows", pa.int32()), ("lead", pa.int32()), ("digest", pa.int64())])
FOUND = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor position of every window of ``data`` (at most STRETCH windows), and all hashes."""
    h, size, factor = data.astype(np.uint64), 1, 0x9E3779B97F4A7C15
    while size < ANCHOR:
        h = h[:-size] * np.uint64(factor) + h[size:]
        factor, size = factor * factor % 2**64, size * 2
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    # The position in the low bits makes the leftmost of equal hashes the smallest.
    low, bits, span = h & ~np.uint64(2 * STRETCH - 1) | np.arange(len(h), dtype=np.uint64), 1, length - ANCHOR + 1
    while bits * 2 <= span:
        low, bits = np.minimum(low[:-bits], low[bits:]), bits * 2
    if bits < span:
        low = np.minimum(low[: len(low) - (span - bits)], low[span - bits :])
    return (low & np.uint64(2 * STRETCH - 1)).astype(np.int64), h


def cut_pieces(length: int):
    """A mapInArrow function from (``key``, ``data``) to PIECES."""
    import xxhash

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = data.as_buffer()
                whole = np.frombuffer(text, np.uint8) if text is not None else np.empty(0, np.uint8)
                for at in range(0, len(whole) - length + 1, STRETCH):
                    part = whole[at : at + STRETCH + length - 1]
                    place, h = anchors(part, length)
                    first = np.flatnonzero(np.diff(place, prepend=-1))
                    count = np.diff(first, append=len(place))
                    anchor = h[place[first]].view(np.int64)
                    view = memoryview(part)
                    digest = np.array([xxhash.xxh3_64_intdigest(view[a : a + n + length - 1]) for a, n in zip(first.tolist(), count.tolist())], np.uint64)
                    out.append((np.full(len(first), key), anchor, first + at, count.astype(np.int32), (place[first] - first).astype(np.int32), digest.view(np.int64)))
                if sum(len(x[0]) for x in out) > 200_000:
                    yield pa.record_batch([np.concatenate(c) for c in zip(*out)], schema=PIECES)
                    out = []
            if out:
                yield pa.record_batch([np.concatenate(c) for c in zip(*out)], schema=PIECES)

    return cut


def classes(group: np.ndarray, texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows in the order of (``group``, text), and what each has in common with the row before it.

    The second array is -1 where a group begins.
    """
    keys = list(zip(group.tolist(), texts))
    order = np.array(sorted(range(len(texts)), key=keys.__getitem__))
    rows = np.frombuffer(b"".join(texts[i].ljust(width, b"\0") for i in order), np.uint8).reshape(len(order), width)
    size = np.array([len(texts[i]) for i in order])
    differ = np.ones((len(order), width + 1), bool)
    differ[1:, :width] = rows[1:] != rows[:-1]
    common = np.minimum(differ.argmax(1), np.minimum(size, np.roll(size, 1)))
    common[np.flatnonzero(np.diff(group[order], prepend=group[order[0]] - 1))] = -1
    return order, common


def repeated(group: np.ndarray, lead: np.ndarray, windows: np.ndarray, texts: list[bytes], length: int) -> np.ndarray:
    """For each piece and each distance from window start to anchor: does an equal window exist?

    Windows at one distance are equal exactly if their parts before the anchor and
    after it are, and both parts' classes follow from the sorted orders.
    """
    span, n = length - ANCHOR + 1, len(texts)
    right, common_right = classes(group, [t[a:] for t, a in zip(texts, lead.tolist())], length)
    left, common_left = classes(group, [t[:a][::-1] for t, a in zip(texts, lead.tolist())], span)
    out = np.zeros((n, span), bool)
    before, after = np.empty(n, np.int64), np.empty(n, np.int64)
    for distance in range(int((lead - windows).min()) + 1, int(lead.max()) + 1):
        here = np.flatnonzero((lead >= distance) & (lead - windows < distance))
        before[left] = np.cumsum(common_left < distance)
        after[right] = np.cumsum(common_right < length - distance)
        pair = before[here] * (n + 1) + after[here]
        order = np.argsort(pair, kind="stable")
        same = np.diff(pair[order]) == 0
        hit = np.zeros(len(here), bool)
        hit[order[1:][same]] = hit[order[:-1][same]] = True
        out[here, distance] = hit
    return out


def compare_pieces(length: int):
    """A mapInArrow function over pieces sorted by anchor (``anchor, digest, lead, windows, bytes``) to FOUND."""

    def judge(table: pa.Table) -> pa.RecordBatch:
        anchor, digest, lead, windows = (table.column(i).to_numpy() for i in range(4))
        group = np.cumsum(np.diff(anchor, prepend=anchor[0]) != 0)
        flags = repeated(group, lead, windows, table.column(4).to_pylist(), length)
        # Distance falls as the window's number rises.
        edges = np.diff(np.pad(flags[:, ::-1].astype(np.int8), ((0, 0), (1, 1))), axis=1)
        row, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        shift = lead[row] - flags.shape[1] + 1
        return pa.record_batch([anchor[row], digest[row], begin + shift, end - 1 + shift], schema=FOUND)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BATCH:
                continue
            table = pa.Table.from_batches(held)
            anchor = table.column(0).to_numpy()
            done = int(np.searchsorted(anchor, anchor[-1]))  # the last group may go on
            if done:
                yield judge(table.slice(0, done))
            held = table.slice(done).to_batches()
        if held:
            yield judge(pa.Table.from_batches(held))

    return compare


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """``key`` and ``ranges``: sorted byte ranges [``from``, ``to``) of repeated strings in ``docs`` (``key``, ``data``)."""
    pieces = saved(docs.mapInArrow(cut_pieces(length), "key long, anchor long, start long, windows int, lead int, digest long"), "pieces")
    contents = pieces.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start", "windows", "lead")).alias("one"))
    # A piece that is alone with its anchor repeats nothing; most of a corpus stays behind here.
    others = F.count(F.lit(1)).over(Window.partitionBy("anchor"))
    contents = saved(contents.withColumn("others", others).where("copies > 1 or others > 1"), "contents")
    whole = contents.where("copies > 1").select("anchor", "digest", F.lit(0).cast("long").alias("first"), (F.col("one.windows") - 1).cast("long").alias("last"))

    # Different pieces around one anchor, each with its bytes.
    wanted = contents.where("others > 1").select("anchor", "digest", "copies", "others", "one.*")
    text = F.substring("data", (F.col("start") + 1).cast("int"), F.col("windows") + length - 1)
    mixed = saved(wanted.join(docs.dropDuplicates(["key"]), "key").select("anchor", "digest", "lead", "windows", text.alias("bytes"), "copies", "others"), "mixed")
    small = mixed.where(F.col("others") <= LARGEST_GROUP).select("anchor", "digest", "lead", "windows", "bytes")
    sorted_groups = small.repartition("anchor").sortWithinPartitions("anchor")
    parts = sorted_groups.mapInArrow(compare_pieces(length), "anchor long, digest long, first long, last long")

    # Groups too large for one task: every window is a row of its own.
    large = mixed.where(F.col("others") > LARGEST_GROUP)
    each = large.select("anchor", "digest", "bytes", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("at"))
    each = each.select("anchor", "digest", F.col("at").cast("long").alias("first"), F.xxhash64(F.substring("bytes", F.col("at") + 1, F.lit(length))).alias("window"))
    again = each.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    single = each.join(again, ["anchor", "window"]).select("anchor", "digest", "first", F.col("first").alias("last"))

    once = contents.where("copies = 1").select("anchor", "digest")
    marks = whole.union(parts.union(single).join(once, ["anchor", "digest"], "left_semi"))
    ranges = pieces.select("key", "anchor", "digest", "start").join(marks, ["anchor", "digest"])
    span = F.struct((F.col("start") + F.col("first")).alias("from"), (F.col("start") + F.col("last") + length).alias("to"))
    return ranges.groupBy("key").agg(F.array_sort(F.collect_set(span)).alias("ranges"))


def merged(ranges: Column) -> tuple[Column, Column]:
    """Starts and ends of the maximal runs that sorted ``ranges`` cover."""
    begins = F.filter(ranges, lambda r, i: F.coalesce(r["from"] > F.get(ranges, i - 1)["to"], F.lit(True)))
    ends = F.filter(ranges, lambda r, i: F.coalesce(F.get(ranges, i + 1)["from"] > r["to"], F.lit(True)))
    return F.transform(begins, lambda r: r["from"]), F.transform(ends, lambda r: r["to"])


def whole_characters(data: Column) -> Column:
    """UTF-8 ``data`` as text, without the bytes of incomplete characters."""
    # Latin-1 shows each byte as one character, so a pattern can find the stray ones.
    shown = F.decode(data, "ISO-8859-1")
    whole = r"([\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3})|[\x80-\xFF]"
    return F.decode(F.encode(F.regexp_replace(shown, whole, "$1"), "ISO-8859-1"), "UTF-8")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    ``docs`` has ``doc_id`` and ``text``, taken as UTF-8 bytes (null: empty). Strings
    may overlap, never cross documents, and are judged on the input. Returns ``row``
    (the input row), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes). Texts shorter than ``length`` stay whole; repeated
    rows are copies of each other and lose everything of at least that length.
    """
    data = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    rows = docs.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    # A row that comes twice goes in twice: its strings start elsewhere as well.
    found = repeated_ranges(rows.select("key", data.alias("data")), length)
    starts, ends = merged(F.col("ranges"))
    runs = found.select("key", starts.alias("starts"), ends.alias("ends"))
    size = F.length(data).cast("long")
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0).cast("long")), "ends"),
        F.concat("starts", F.array(size)),
        lambda a, b: F.hex(F.substring(data, (a + 1).cast("int"), (b - a).cast("int"))),
    )
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda a, x: a + x)
    return rows.join(runs, "key", "left").select(
        "row",
        size.alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("starts"), F.lit(0)).cast("long").alias("n_spans"),
        F.when(F.col("starts").isNull(), data).otherwise(F.unhex(F.array_join(gaps, ""))).alias("kept"),
    )
