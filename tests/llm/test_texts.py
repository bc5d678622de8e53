"""Text operators against plain versions of the same rules. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from thermline.llm import language, minhash, mixing, packing, quality, queries, repeats, shared, urls

DOCS = "doc_id bigint, text string, lang string, source string, row string, key string"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", "x", "y") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t", "a", "é ü\n\nß", "a b c a b c", "x " * 300]


def test_quality_counts(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(words(rng, n, 12)) + "\n# a | b\nline\nline" for n in (3, 60, 200)]
    got = {r.row.doc_id: r for r in quality.assess(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {j + k for j in range(len(w) - 2) if seen[tuple(w[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_failed_lines_go_and_a_gutted_document_is_rejected(spark):
    rng = random.Random(7)
    prose = [" ".join(words(rng, 12)) + "." for _ in range(12)]
    bar = "home | news | about | contact"
    docs = frame(spark, ["\n".join(prose + [bar]), "\n".join(prose + [bar] * 40)])
    kept = quality.keep_clean(docs).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(0, "\n".join(prose))]
    assert quality.keep_clean(docs).columns == docs.columns


def test_lines_are_judged_by_their_length(spark):
    rng = random.Random(9)
    article = lambda: " ".join(words(rng, 300, 10**6))
    good = [
        article() + " « Oui », dit-elle. « Non », dit-il. « Bon », dit-elle. " + article(),
        article() + " the new privacy policy was debated. " + article(),
        article() + " a | b | c | d " + article(),
        "« Quoi\u202f! — Toi\u202f? — Moi\u202f! — Jamais\u202f!\u00a0»",
        "“No!” — “Yes!” — “Don’t!” she said… ‘Why?’",
        "„Halt!“, rief er – »Nein!«",
    ]
    bad = ["home | news | about | contact", "Read our privacy policy", "Example Inc. All rights reserved. Terms of use", "=== *** === ###", "BUY!! THIS!! NOW!!", ("home | news | about | " * 40).strip()]
    lines = spark.createDataFrame(list(enumerate(good + bad)), "i int, line string")
    failed = {r.i: r.failed for r in lines.select("i", quality.failed_line(F.col("line")).alias("failed")).collect()}
    assert [failed[i] for i in range(len(failed))] == [False] * len(good) + [True] * len(bad)
    assert [r.text for r in quality.keep_clean(frame(spark, good[:3])).collect()] == good[:3]


def removed(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append((sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(x for x, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("largest", [20_000, 1])
def test_repeated_strings_match_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(repeats, "LARGEST_GROUP", largest)
    rng = random.Random(2)
    base = " ".join(words(rng, 120))
    texts = ODD + [base, base, base[:150] + "!" + base[151:], "lead " + base[100:330] + " tail", base[40:180], "z" * 260, "ab" * 200]
    texts += [base[:k] + "#" + base[k + 1 :] for k in (30, 90, 200, 260)] + [" ".join(words(rng, 80))]
    got = {r.row.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(frame(spark, texts), 64).collect()}
    assert [got[i] for i in range(len(texts))] == removed(texts, 64)


def test_cut_characters_are_dropped(spark):
    data = "aé€𝄞z".encode()
    df = spark.createDataFrame([(data,), (data[2:],), (data[:-2],)], "d binary")
    assert [r[0] for r in df.select(repeats.whole_characters(F.col("d"))).collect()] == ["aé€𝄞z", "€𝄞z", "aé€"]


def test_sketches_tell_unlike_copies_apart_and_lose_no_link(spark):
    rng = np.random.default_rng(11)
    base = rng.integers(-(2**31), 2**31, 200)
    sets = []
    for changed in [0, 1, 5, 10, 11, 12] + [24] * 40:
        copy = base.copy()
        copy[rng.choice(200, changed, replace=False)] = rng.integers(-(2**31), 2**31, changed)
        sets.append(np.unique(copy.astype(np.int32)))
    marks = spark.createDataFrame([(i, (len(s), minhash.sketch(s).tolist())) for i, s in enumerate(sets)], "i int, m struct<size: int, sketch: array<bigint>>")
    pairs = marks.toDF("i", "a").join(marks.toDF("j", "b"), F.col("i") < F.col("j"))
    passed = {(r.i, r.j) for r in pairs.where(minhash.may_link(F.col("a"), F.col("b"), 0.8)).collect()}
    alike = lambda a, b: len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    links = {(i, j) for j in range(len(sets)) for i in range(j) if alike(sets[i], sets[j]) >= 0.8}
    assert links and links <= passed
    # Copies with 24 changes each are no links of each other.
    assert sum(i > 5 for i, _ in passed) < 0.05 * 40 * 39 / 2


@pytest.mark.parametrize("counted, rows", [(False, 5), (True, 5), (False, 1)])
def test_near_duplicates_match_brute_force(spark, counted, rows):
    # With one row in a band, a bucket holds many documents that are no duplicates.
    rng = random.Random(3)
    texts = list(ODD)
    for _ in range(12):
        base = words(rng, rng.randrange(20, 150))
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    form = words(rng, 100)
    texts += [" ".join(form + words(rng, 30) + [f"form{i // 2}"] * 6) for i in range(40)]
    texts += [t + " end" for t in texts[-9:]]
    sets = []
    for t in texts:
        w = (t or "").split()
        runs = collections.Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else {}
        sets.append({(k, j) for k, n in runs.items() for j in range(n if counted else 1)})
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = minhash.near_duplicates(frame(spark, texts), counted=counted, rows=rows)
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(group))


def test_copies_and_repeated_ids_share_a_class(spark):
    text = " ".join(f"w{i}" for i in range(90))
    rows = [(7, text), (7, text), (3, text), (9, text + " end"), (5, text + " end"), (1, "other words"), (2, None), (4, None), (8, "x y"), (8, "z")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.kept) for r in found) == sorted((i, 3 if i in (3, 5, 7, 9) else i, i not in (5, 7, 9)) for i, _ in rows)


def test_one_row_of_each_class_stays_whole(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(words(rng, 150, 10**6)) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (7, d), (4, d), (None, d), (4, "short"), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", "x", "y") for i, t in rows], DOCS).repartition(3)
    one = queries.keep_one_of_each_class(spark, docs, "")
    expected = collections.Counter([(1, a), (None, b), (None, c), (4, d), (4, "short"), (5, None)])
    assert one.columns == docs.columns
    assert collections.Counter((r.doc_id, r.text) for r in one.collect()) == expected
    left = queries.cut_repeats(spark, one, "").collect()
    assert collections.Counter((r.doc_id, r.text) for r in left) == expected - collections.Counter([(5, None)])


def test_signatures_estimate_weighted_similarity():
    items = np.arange(40, dtype=np.uint64)
    a, b = np.ones(40), np.ones(40)
    a[:10], b[10:20] = 5, 3
    sa, sb = minhash.signatures([(items, a), (items, b)], 4000)
    assert abs((sa == sb).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200)]
    got = {r.node: r.component for r in shared.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 300: 200}


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_round_trip(spark, vocabulary):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = ODD + ["Straße, ΣΑΣ. don't<|endoftext|> İi áé, x² ½. 中文 it's", "y" * 500] + [" ".join(words(rng, n)) + "." for n in (5, 90, 300)]
    plain = Tokenizer.from_file(vocabulary)
    rows = packing.pack(frame(spark, texts).repartition(3), vocabulary, length=64).collect()
    at = collections.defaultdict(list)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
    for r in rows:
        at[r.sequence_id].append((r.offset, r.length))
    for sequence, pieces in at.items():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 64 or sequence == max(at)


def test_units_are_encoded_once_and_as_in_whole_texts(vocabulary):
    known = packing.UnitTokenizer(vocabulary)
    data = np.frombuffer("The the, THE... don't the2the".encode(), np.uint8)
    assert packing.units(data, np.array([0, len(data)]))[0].dictionary.to_pylist() == ["the", ",", "...", "don't", "2"]
    rng = random.Random(6)
    # Made-up strings that mix letters, marks, digits, white space and whole special tokens.
    signs = [*"aAbé ÉÀ×÷ßΣσς.,!'<>|0 19\n\t\r\x00 \u0301中İ½² s t \u3000 ", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = [None, ""] + ["".join(rng.choices(signs, k=rng.randrange(25))) for _ in range(3000)]
    ids, sizes = known.encode(pa.array(texts, pa.string()), 2)
    for text, got in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        assert got.tolist() == known.tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_languages_held_out(spark):
    rng = random.Random(5)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ein", "ung"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40))
    rows = [(i, text(lang), lang) for i in range(60) for lang in [rng.choice(["aa", "bb"])]]
    schema = "doc_id bigint, text string, lang string"
    parser = language.learn(spark.createDataFrame(rows[:40] + [(99, None, "cc"), (98, "x", None)], schema))
    assert parser.names == ["aa", "bb"]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows[40:] + [(70, None, ""), (71, "12 !", "")], schema), parser).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows[40:])
    assert found[70].lang_pred == found[71].lang_pred == "und"
    nothing = language.learn(spark.createDataFrame([], schema))
    assert language.identify(spark.createDataFrame(rows[:1], schema), nothing).collect()[0].lang_pred == "und"


def test_a_shared_header_does_not_hide_the_language(spark):
    rng = random.Random(10)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ein", "ung"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    header = "permission is hereby granted to any person " * 7
    schema = "doc_id bigint, text string, lang string"
    parser = language.learn(spark.createDataFrame([(i, header + text(lang, 200), lang) for i in range(20) for lang in parts], schema))
    rows = [(i, text(lang, 40), lang) for i, lang in enumerate([*parts] * 5)]
    found = {r.doc_id: r.lang_pred for r in language.identify(spark.createDataFrame(rows, schema), parser).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_phrases_are_the_longest_that_a_sample_holds():
    parser = language.CrossParser({"a": "abracadabra", "b": "zzz"})
    # abracadab | xra | dabra: a letter that no sample has belongs to the phrase after it.
    assert round(parser.entropies(["abracadabxradabra"])[0, 0] * 17 / parser.costs[0]) == 3


def test_url_rules_and_model(spark):
    pages = [(1, "http://WWW.Example.com/en/1?x"), (2, "https://shop.example.com/en/2"), (3, "https://a.com/x"), (4, "no scheme"), (5, None), (6, "http://x.net/fr/1#a")]
    pages += [(10 + i, f"http://good{i}.com/story/{i}") for i in range(30)] + [(50 + i, f"http://bad{i}.net/es/casino{i}") for i in range(30)]
    pages += [(90, "http://good.org/story/5"), (91, "http://bad.org/es/casino7")]
    got = {r.page_id: r for r in urls.judge(spark.createDataFrame(pages, "page_id bigint, url string"), ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"]).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert (got[2].rule, got[2].verdict, got[3].rule, got[6].rule) == ("example.com/en/", "block", "com/", "net/fr/")
    assert (got[4].host, got[4].path, got[4].rule, got[5].host) == ("", "", None, "")
    assert (got[90].verdict, got[91].verdict) == ("allow", "block")


def test_sample_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, 20)), rng.choices(["en", "de", None], [8, 1, 1])[0], rng.choice("st"), "", "") for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = mixing.sample(docs, {"m_lang": F.col("lang"), "m_source": F.col("source")}, {"m_lang": {"en": 0.6, "de": 0.2}, "m_source": 0.0}, keep=0.3)
    total = kept.agg(F.sum("tokens")).collect()[0][0]
    share = {r.m_lang: r.n / total for r in kept.groupBy("m_lang").agg(F.sum("tokens").alias("n")).collect()}
    assert abs(share["en"] - 0.6) < 0.04 and abs(share["de"] - 0.2) < 0.04
    assert mixing.sample(docs.limit(0), {"m": F.col("lang")}, {"m": 0.5}).count() == 0


def test_empty_tables(spark, vocabulary):
    none = frame(spark, ["x"]).limit(0)
    assert quality.keep_clean(none).count() == repeats.remove_repeats(none).count() == minhash.near_duplicates(none).count() == 0
    assert packing.pack(none, vocabulary).count() == 0


def test_pipeline_stage_removes_repeated_passages(spark):
    rng = random.Random(12)
    passage, other = (" ".join(words(rng, n, 10**6)) for n in (55, 20))
    texts = [" ".join(words(rng, 80, 10**6)) + " " + passage, passage + " " + " ".join(words(rng, 80, 10**6)), other, other + " x"]
    cut = {r.doc_id: r.text for r in queries.cut_repeats(spark, frame(spark, texts), "").collect()}
    assert len(passage) > 250 > len(other)
    assert [passage[9:-9] in cut[i] for i in (0, 1)] == [False, False]
    assert (len(cut[0].split()), cut[2], cut[3]) == (80, texts[2], texts[3])


def test_pipeline_stages_leave_no_work_files(spark, scratch, monkeypatch):
    texts = [" ".join(words(random.Random(i % 2), 80)) for i in range(4)]
    frame(spark, texts).withColumn("n_chars", F.length("text")).write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(shared, "new_work_dir", lambda spark, name: f"{scratch}/work/{name}-{random.random()}")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [s for s in corpus_pipeline.STAGES if s[0] in ("near-duplicates", "repeated strings")])
    kept = shared.saved(frame(spark, texts), "kept")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == [0, 1]
    # Only what the stages wrote themselves goes.
    assert kept.count() == 4
    assert [f.split("-")[0] for f in os.listdir(f"{scratch}/work")] == ["kept"]


def test_documents_without_an_id_are_kept(spark):
    text = " ".join(words(random.Random(4), 60))
    docs = spark.createDataFrame([(None, text), (3, text), (2, text), (None, None)], "doc_id bigint, text string")
    found = sorted((str(r.doc_id), r.class_id, r.kept) for r in minhash.near_duplicates(docs).collect())
    assert found == [("2", 2, True), ("3", 2, False), ("None", None, True), ("None", None, True)]
