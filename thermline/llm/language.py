"""Language identification by cross-parsing.

Each language's sample text becomes a suffix automaton, which knows every string in
it. A text is cut greedily into the longest phrases that a sample contains: the
language that needs the fewest phrases, weighted by what it costs to point into its
sample, is the text's language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Texts are parsed in stretches of so many characters side by side; a phrase ends with its
# stretch. A letter that no sample has belongs to the phrase after it.
STRETCH = 512
# Marks a transition that begins a new phrase.
BREAK = 1 << 30


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``."""
    moves: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state != -1 and c not in moves[state]:
            moves[state][c] = new
            state = link[state]
        if state != -1:
            target = moves[state][c]
            if longest[target] == longest[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state != -1 and moves[state].get(c) == target:
                    moves[state][c] = copy
                    state = link[state]
        last = new
    return moves


class CrossParser:
    """Automata of all languages over one alphabet, as transition tables."""

    def __init__(self, samples: dict[str, str]):
        letters = sorted({c for text in samples.values() for c in text if c.isalpha()})
        # 0: anything but a letter; 1: letters that no sample has.
        self.alphabet = {c: i + 2 for i, c in enumerate(letters)}
        self.size = len(letters) + 2
        self.names = sorted(samples)
        self.code_table: np.ndarray | None = None
        self.tables, self.costs = [], []
        for name in self.names:
            codes = self.codes(samples[name])
            moves = suffix_automaton(codes.tolist())
            root = np.zeros(self.size, np.int32)
            root[list(moves[0])] = list(moves[0].values())
            table = np.tile(root | BREAK, (len(moves), 1))
            for state, out in enumerate(moves):
                table[state, list(out)] = list(out.values())
            self.tables.append(table.ravel())
            self.costs.append(np.log2(len(codes) + 2))

    def codes(self, text: str) -> np.ndarray:
        """One code per letter, and one for each run of other characters."""
        if self.code_table is None:
            self.code_table = np.array([chr(i).isalpha() for i in range(0x110000)], np.int32)
            self.code_table[[ord(c) for c in self.alphabet]] = list(self.alphabet.values())
        raw = self.code_table[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        return raw[(raw != 0) | (np.roll(raw, 1) != 0)]

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Bits per character of every text in every language's phrases."""
        codes = [self.codes(t) for t in texts]
        pieces = [(i, c[at : at + STRETCH]) for i, c in enumerate(codes) for at in range(0, len(c), STRETCH)]
        pieces.sort(key=lambda p: -len(p[1]))
        owner = np.array([i for i, _ in pieces], np.int64)
        sizes = np.array([len(c) for _, c in pieces], np.int64)
        grid = np.zeros((STRETCH, len(pieces)), np.int32)
        for lane, (_, c) in enumerate(pieces):
            grid[: len(c), lane] = c
        active = np.searchsorted(-sizes, -np.arange(STRETCH), side="left")  # lanes longer than each step
        out = np.empty((len(texts), len(self.names)))
        length = np.maximum([len(c) for c in codes], 1)
        for k, (table, cost) in enumerate(zip(self.tables, self.costs)):
            state, phrases = np.zeros(len(pieces), np.int32), np.ones(len(pieces), np.int64)
            for step, n in enumerate(active.tolist()):
                if not n:
                    break
                move = table[state[:n] * self.size + grid[step, :n]]
                phrases[:n] += move >> 30
                state[:n] = move & (BREAK - 1)
            out[:, k] = np.bincount(owner, phrases, len(texts)) * cost / length
        return out


def passages(text: Column, seed: Column, characters: int, count: int = 5) -> Column:
    """``characters`` of ``text`` from ``count`` places, one in each equal part of it; a shorter text stays whole.

    Hashes of ``seed`` choose the places.
    """
    size, n = characters // count, F.length(text)
    found = []
    for k in range(count):
        begin, end = F.floor(n * k / count), F.floor(n * (k + 1) / count)
        start = begin + F.pmod(F.xxhash64(seed, F.lit(k)), end - begin - size + 1) + 1
        found.append(F.substring(text, start.cast("int"), F.lit(size)))
    return F.when(n <= characters, text).otherwise(F.concat_ws(" ", *found))


def learn(labelled: DataFrame, documents: int = 80, characters: int = 250) -> CrossParser:
    """A parser from passages of a fixed number of documents per language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. About ``documents`` times
    ``characters`` characters per language are used at most, from places all over the
    documents whose ids have the smallest hashes, so that a header in another language
    does not stand for the text; rows without a language or text are left out.
    """
    some = labelled.where("lang is not null and text rlike '\\\\p{L}'").select(
        "lang", F.xxhash64("doc_id").alias("h"), F.lower(passages(F.col("text"), F.col("doc_id"), characters)).alias("text")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h", "text"))
    chosen = some.withColumn("rank", rank).where(F.col("rank") <= documents)
    samples: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "rank").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return CrossParser({lang: " ".join(texts) for lang, texts in samples.items()})


def identify(docs: DataFrame, parser: CrossParser) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the relative distance to the second-best language, from 0 (a tie, won
    by the first name) to 1. A text that is null or has no letters is ``und`` with
    score 0. Repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                texts = batch.column(1).to_pylist()
                if parser.names:
                    bits = parser.entropies([t or "" for t in texts])
                    best = bits.argmin(1)
                    two = np.sort(bits, 1)[:, :2]
                    score = 1 - two[:, 0] / np.maximum(two[:, -1], 1e-12) if len(parser.names) > 1 else np.ones(len(texts))
                known = [t is not None and len(parser.names) > 0 for t in texts]
                names = [parser.names[best[i]] if ok else "und" for i, ok in enumerate(known)]
                yield pa.record_batch([batch.column(0), names, [float(score[i]) if ok else 0.0 for i, ok in enumerate(known)]], schema=schema)

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    return docs.select(F.col("doc_id").cast("long"), lettered.alias("text")).mapInArrow(predict, "doc_id long, lang_pred string, score double")
