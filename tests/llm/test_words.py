"""Operators on words against plain versions of the same rules. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import string
import zlib

import pytest

from thermline.llm import contamination, resampling, spelling

DOCS = "doc_id bigint, text string, n_words string, shingle string, score string, window_id string"


def words(text):
    lowered = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in rows], DOCS)


def some_texts(seed, n, vocabulary):
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(45))) for _ in range(n)]
    rows = list(enumerate(texts)) + [(None, texts[3]), (None, "the"), (n, None), (n, None), (n + 1, ""), (5, texts[5])]
    return rows + [(n + 2, "É é\n" + "x " * 30_000)]


def test_contamination_matches_brute_force(spark):
    items = [(1, "the"), (2, "a b C"), (3, None), (4, ""), (None, "x y z w v"), (5, "a b c"), (6, " ".join(f"q{i}" for i in range(12)) + " q1 q2"), (7, "é")]
    docs = some_texts(1, 250, ["The", "a", "b", "c", "x", "y", "z", "w", "É", "q0", "q1"]) + [(900, "- ".join(f"Q{i}" for i in range(12)))]
    windows = collections.defaultdict(set)
    for i, text in items:
        w = words(text)
        for k in range(max(len(w) - 10, 0) + 1 if w else 0):
            windows[tuple(w[k : k + 10])].add("" if i is None else str(i))
    want = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(w[k : k + size])]
        want.append((i, len(w), len(hit), tuple(sorted(found))))
    rows = contamination.contaminated(frame(spark, docs), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in rows], key=str) == sorted(want, key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_a_plain_version(spark, longest):
    docs, target = some_texts(2, 400, ["The", "a", "b", "c", "é", "É", "x1"]), ["a b the", None, "a a a"]

    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + k]).encode()) % 10_000 for k in range(1, longest + 1) for i in range(len(w) - k + 1)]

    corpus = collections.Counter(b for _, t in docs for b in features(t))
    wanted = collections.Counter(b for t in target for b in features(t))
    ratio = (corpus.total() + 10_000) / (wanted.total() + 10_000)
    want = []
    for i, text in docs:
        f = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * ratio / (corpus[b] + 1))) for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words(text))])
    enough = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, r in enumerate(enough[: len(enough) // 10], 1):
        r[4] = rank
    got = resampling.resample(frame(spark, docs), spark.createDataFrame([(t,) for t in target], "text string"), longest=longest).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str(tuple(r[:5])) for r in want)


@pytest.mark.parametrize("segment_rows", [10, 100, 5000])
def test_ranks_are_exact_however_the_sort_is_cut(spark, segment_rows):
    # A third of all rows are the same.
    rows = [(i % 50 if i % 7 else None, i % 5) if i % 3 else (7, 4) for i in range(1000)]
    got = resampling.ranked(spark.createDataFrame(rows, "doc_id bigint, score bigint"), 400, segment_rows).collect()
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert len(got) == len(rows) and [r["rank"] for r in drawn] == list(range(1, 401))
    assert [(r.doc_id, r.score) for r in drawn] == sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or 0))[:400]


def one_edit(a, b):
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :])


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(5)
    n = {"a" * 3000: 1, "a" * 3001: 20, "\U0001f600bcdefg": 100, "\U0001f600bcdef": 1}
    while len(n) < 700:
        n["".join(rng.choice("abé") for _ in range(rng.randrange(4, 9)))] = rng.choice([1, 2, 10, 100, 1000, 10**6])
    near = {w: [x for x in n if abs(len(x) - len(w)) < 2 and one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) if near[w] else None for w in n}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    vocabulary = spark.createDataFrame([*n.items(), ("abc", 1), (None, 5)], "word string, n int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(vocabulary).collect()}
    assert got.pop("abc") == (None, "abc", 1, 0, None)
    assert got == {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_letter_runs(spark):
    runs = spelling.letter_runs(frame(spark, [(1, "Ärger, DON'T 3xœz ÉA"), (2, None), (3, " ")])).collect()
    assert [tuple(r) for r in runs] == [(1, w) for w in ["Ärger", "don", "t", "x", "z", "Éa"]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, item_id bigint, text string")
    assert contamination.contaminated(none, none).count() == 0
    assert resampling.resample(none, none).count() == 0
    assert spelling.variants(spark.createDataFrame([], "word string, n bigint")).count() == 0
    some = frame(spark, [(1, "a b c")])
    assert [tuple(r) for r in contamination.contaminated(some, none).collect()] == [(1, 3, 0, [])]
    assert resampling.resample(some, none).count() == 1
