"""Packing tokenised documents into fixed windows by concatenating and cutting.

A first pass tokenises each document once and notes where it starts within its
partition. The partitions' token totals, summed in order, give every document its
place in one endless run of tokens; cutting that run at multiples of the window
length fills every sequence but the last.
"""

from __future__ import annotations

import functools
import itertools
import os
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermline.llm.shared import saved

# Bytes of text that are tokenised together; each different unit in them is encoded once.
TOGETHER = 16 << 20
# What a byte belongs to. A word with any other byte is one unit, left to the tokenizer.
SPACE, LETTER, DIGIT, MARK, OTHER = range(5)
KINDS = np.array(
    [
        SPACE if c in " \n" else LETTER if c.isascii() and c.isalpha() or c == "\u00c3" else DIGIT if c in string.digits else MARK if c in string.punctuation and c not in "'<" else OTHER
        for c in map(chr, range(256))
    ],
    np.uint8,
)


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The runs of letters or marks, digits and odd words in UTF-8 ``data``, with A-Z of runs in lower case.

    ``offsets`` are where its texts begin, and its end. The second array counts the units before each of them.
    """
    kind = KINDS[data]
    # The bytes C3 80 to C3 BF are letters, but for the signs of multiplication and division.
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    kind[second[data[second] & 0xDF != 0x97]] = LETTER
    kept = kind != SPACE
    words = kept.copy()
    words[1:] &= ~kept[:-1]
    first = offsets[offsets < len(data)]
    words[first] = kept[first]
    if (kind == OTHER).any():
        word = np.cumsum(words, dtype=np.int32)
        odd = np.zeros(len(data) + 1, bool)
        odd[word[kind == OTHER]] = True
        kind[odd[word] & kept] = OTHER
    begins = kept & (words | (kind == DIGIT) | (np.diff(kind, prepend=SPACE) != 0))
    small = data | ((kind == LETTER) & (data - np.uint8(65) < 26)).view(np.uint8) << np.uint8(5)
    places = np.append(np.flatnonzero(begins[kept]), np.count_nonzero(kept)).astype(np.int32)
    found = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(small[kept]))
    return found.dictionary_encode(), np.searchsorted(np.flatnonzero(begins), offsets)


class UnitTokenizer:
    """Token ids of many texts, with each different unit encoded once.

    For vocabularies that lower-case text and never join letters, digits, marks or
    white space in one token: a text's ids are then those of its units.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def direct(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def table(self, found: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all units ``found`` in one array, where each unit's begin, and how many they are."""
        # Letters alone are one unit to the tokenizer, so many are encoded at a time. Some are not in lower case.
        plain = np.array([u.lower().isalpha() and unicodedata.is_normalized("NFC", u) for u in found], bool)
        runs, rest = np.flatnonzero(plain), np.flatnonzero(~plain)
        parts = [self.direct(" ".join([found[i] for i in runs[at : at + 500]])) for at in range(0, len(runs), 500)]
        sizes = [np.diff(np.flatnonzero(self.ends[ids]), prepend=-1) for ids in parts]
        single = [self.direct(found[i]) for i in rest]
        size = np.zeros(len(found), np.int64)
        size[runs] = np.concatenate([*sizes, np.empty(0, np.int64)])
        size[rest] = [len(ids) for ids in single]
        order = np.concatenate([runs, rest])
        begin = np.zeros(len(found), np.int64)
        begin[order] = np.cumsum(size[order]) - size[order]
        return np.concatenate([*parts, *single, np.empty(0, np.uint32)]), begin, size

    def encode(self, texts: pa.StringArray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` (null: none), each followed by ``end``, and how many each has."""
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())]).astype(np.int64)
        data = np.frombuffer(b"".join(t.as_buffer() for t in texts if t.is_valid), np.uint8)
        found, before = units(data, offsets)
        ids, begin, size = self.table(found.dictionary.to_pylist())
        code = found.indices.to_numpy()
        each = size[code]
        stops = np.concatenate([[0], np.cumsum(each)])
        place = np.repeat((begin[code] - stops[:-1]).astype(np.int32), each)
        place += np.arange(stops[-1], dtype=np.int32)
        counts = np.diff(stops[before])
        last = np.cumsum(counts + 1) - 1
        out = np.full(stops[-1] + len(texts), end, "<u4")
        free = np.ones(len(out), bool)
        free[last] = False
        out[free] = ids[place]
        return out, counts + 1


@functools.lru_cache(1)
def unit_tokenizer(path: str) -> UnitTokenizer:
    """The tokenizer of this Python worker, which serves one task after another."""
    return UnitTokenizer(path)


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``size`` bytes of ``column``, with at least one row each."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(total // size)) + 1
    for a, b in itertools.pairwise([0, *cuts.tolist(), batch.num_rows]):
        yield batch.slice(a, b - a)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``ids``, ``doc_tokens``, ``part`` and ``start`` (within the part), written once."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("part", pa.int32()), ("before", pa.int64())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, total = unit_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for piece in itertools.chain.from_iterable(slices(b, "text", TOGETHER) for b in batches if b.num_rows):
            ids, sizes = known.encode(piece.column("text"), end_id)
            stops = np.concatenate([[0], np.cumsum(sizes)])
            data = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((stops * 4).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.record_batch([piece.column("doc_id"), data, sizes, pa.array(np.full(len(sizes), part, np.int32)), total + stops[:-1]], schema=schema)
            total += int(stops[-1])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return saved(narrow.mapInArrow(encode, "doc_id long, ids binary, doc_tokens long, part int, before long"), "tokens")


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id``, ``text``), packed into sequences of ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every machine can read. Each
    document is its tokens and ``end_id``; a null or empty text is ``end_id`` alone.
    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32 bits each), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (where the piece starts in its sequence). Only the
    last sequence is not full. Repeated rows are packed as often as they come.
    """
    runs = tokenized(docs, tokenizer, end_id)
    # One row per partition of the first pass, so small enough to broadcast.
    totals = runs.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    placed = runs.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("before"))
    last = F.col("first") + F.col("doc_tokens") - 1
    window = lambda x: (x - x % length) / length
    cut = placed.withColumn(
        "sequence_id", F.explode(F.sequence(window(F.col("first")).cast("long"), window(last).cast("long")))
    )
    begin = F.greatest(F.col("first"), F.col("sequence_id") * length)
    end = F.least(F.col("first") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    pieces = cut.select("doc_id", "ids", "doc_tokens", "sequence_id", (begin - F.col("first")).alias("start"), (end - begin).alias("length"), (begin % length).alias("offset"))
    ids = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return pieces.select("doc_id", "start", "length", ids.alias("ids"), "doc_tokens", "sequence_id", "offset")
