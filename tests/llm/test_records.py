"""Vectors, archives and conversations against plain versions. All content is made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random

import numpy as np

from thermline.llm import chat, vectors, warc


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(40):
        centre = rng.normal(size=8)
        for _ in range(rng.integers(1, 5)):
            rows.append((centre + rng.normal(size=8) * rng.choice([0.02, 0.15])).tolist())
    rows += [rows[0], rows[0], [0.0] * 8, None, [], [float("nan")] * 8, [1.0] * 7 + [None], [2 * x for x in rows[0]]]
    labels = [int(rng.integers(0, 2)) for _ in rows]
    labels[1] = None
    data = list(zip(range(len(rows)), rows, labels))
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(spark.createDataFrame(data, "vec_id bigint, embedding array<double>, label int")).collect()}
    good = lambda v: v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    near = [[j for j in range(len(rows)) if j != i and labels[i] is not None and labels[i] == labels[j] and good(rows[i]) and good(rows[j]) and cosine(rows[i], rows[j]) >= 0.93] for i in range(len(rows))]
    for i in range(len(rows)):
        reach, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - reach
            reach |= new
            todo += new
        assert got[i] == (len(near[i]), min(reach)), i


def test_archives_round_trip(spark):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n", "<p>a</p>", "x" * 9000]
    pages = [(i, f"http://b.example.org/{i % 3}?q" if i else None, h) for i, h in enumerate(html)]
    rows = warc.archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), min_bytes=1).collect()
    assert len(rows) == len(pages)
    for r in rows:
        data = (html[r.page_id] or "").encode()
        last = max(i for i, h in enumerate(html) if (h or "").encode() == data) if data else r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if last == r.page_id else ("revisit", last))
    order = [(r.url_key, r.page_id) for r in sorted(rows, key=lambda r: (r.part, r.place))]
    assert order == sorted(order) and order[-1][0] == "org,example,b)/2?q"


def test_odd_pages_are_archived(spark):
    schema = "page_id bigint, url string, html string, refers_to string, digest string, size string"
    pages = spark.createDataFrame([(1, "http://a.example/", "x", "r", "d", "s"), (None, "http://a.example/", "x", "r", "d", "s")], schema)
    assert [(r.page_id, r.record_type, r.refers_to) for r in warc.archive(pages).collect()] == [(1, "response", None)]
    assert warc.archive(pages.limit(0)).count() == 0


def test_runs_merge_in_order():
    rng = random.Random(2)
    for k in range(9):
        runs = [sorted((rng.choice("abc"), "", rng.randrange(20)) for _ in range(rng.randrange(7))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(itertools.chain(*runs))


def cheapest(roles):
    """Least cost over all repairs, by trying every step at every turn."""
    costs = {chat.START: 0}
    for role in roles:
        new = {}
        for before, after, cost, *_ in chat.steps(role):
            if before in costs:
                new[after] = min(new.get(after, 1 << 60), costs[before] + cost)
        costs = new
    return min(c + chat.CLOSING[s] for s, c in costs.items())


def test_repairs_are_legal_and_cheapest():
    for roles in itertools.chain(*(itertools.product(range(4), repeat=n) for n in range(1, 6))):
        path = chat.repair(list(roles))
        assert path[0][0] == chat.START and all(a[1] == b[0] for a, b in zip(path, path[1:]))
        assert sum(step[2] for step in path) + chat.CLOSING[path[-1][1]] == cheapest(roles)


def test_rendering(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "assistant", "<|im_end|>"), (2, 0, None, None), (None, 3, "bot", "x"), (3, 0, "system", "s"), (3, 0, "system", "s")]
    rows = chat.render(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    text = lambda c: "".join(r.rendered for r in sorted(rows, key=lambda r: r.place) if r.conv_id == c)
    assert text(1) == "<|im_start|>user\nhi\nthere<|im_end|>\n<|im_start|>assistant\n< |im_end|><|im_end|>\n"
    assert text(2) == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert len(rows) == len(turns)


def test_a_conversation_over_many_tasks_is_repaired_as_one(spark):
    rng = random.Random(3)
    roles = [rng.choice(["user", "assistant", "system", "?"]) for _ in range(400)]
    turns = spark.createDataFrame([(1, i, r, str(i)) for i, r in enumerate(roles)] + [(2, 0, "user", "a")], "conv_id bigint, turn bigint, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = sorted((r for r in chat.render(turns).collect() if r.conv_id == 1), key=lambda r: r.turn)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    path = chat.repair([chat.CODES.get(r, 0) for r in roles])
    cost = {"keep": 0, "merge": chat.MERGE, "relabel": chat.RELABEL, "insert": chat.INSERT}
    closing = chat.CLOSING[chat.CODES[rows[-1].role]]
    assert sum(cost[r.action] for r in rows) + closing == sum(s[2] for s in path) + chat.CLOSING[path[-1][1]]
