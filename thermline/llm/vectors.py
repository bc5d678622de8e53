"""Near-duplicate vectors by dual traversal of cover trees.

The vectors of a label are cut into blocks around a few centres. Two blocks meet in
one task unless their covering balls lie too far apart. There, each block's vectors
form a tree of balls whose radii halve from level to level, and both trees are
descended together: a pair of balls that no link can span is dropped with all the
vectors in it. What is left are exactly the pairs within the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermline.llm.shared import components, saved

# Vectors in a block, most centres per large label (one per block), and the number of labels that get centres.
BLOCK = 2048
CENTRES = 16
CENTRED_LABELS = 64
# Rounding allowance when balls are compared; pairs themselves are judged by their cosine.
SLACK = 1e-6


class Ball:
    """Vectors ``members`` around the vector ``centre``, and the smaller balls that hold them."""

    def __init__(self, x: np.ndarray, members: np.ndarray, centre: int, radius: float):
        self.members, self.centre, self.radius = members, centre, radius
        self.inner: list[Ball] = []
        if len(members) == 1 or radius <= SLACK:
            return
        apart = distances(x[members], x[members])
        free = np.ones(len(members), bool)
        for i in range(len(members)):
            if free[i]:
                near = np.flatnonzero(free & (apart[i] <= radius / 2))
                free[near] = False
                self.inner.append(Ball(x, members[near], int(members[i]), float(apart[i, near].max())))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def linked_pairs(x: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a vector in ``a`` and one in ``b`` (indices into ``x``) with at least ``cosine``."""
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    tree = lambda part: Ball(x, part, int(part[0]), float(distances(x[part], x[part[:1]]).max()))
    left = tree(a)
    todo, found = [(left, left if a is b else tree(b))], []
    while todo:
        one, other = todo.pop()
        ones, others = one.inner or [one], other.inner or [other]
        apart = distances(x[[n.centre for n in ones]], x[[n.centre for n in others]])
        limit = np.add.outer([n.radius for n in ones], [n.radius for n in others]) + reach
        for i, j in zip(*np.nonzero(apart <= limit)):
            if ones[i].inner or others[j].inner:
                todo.append((ones[i], others[j]))
            else:
                p, q = ones[i].members, others[j].members
                r, s = np.nonzero(x[p] @ x[q].T >= cosine)
                found.append((p[r], q[s]))
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def compare_blocks(cosine: float):
    """An applyInArrow function over the vectors of two blocks (or of one with itself).

    Returns per linked vector the number of vectors it links with and the smallest
    vector that it reaches within the task.
    """
    schema = pa.schema([("vec", pa.int64()), ("n", pa.int64()), ("near", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, block = (table.column(c).to_numpy() for c in ("vec", "copies", "block"))
        x = np.array(table.column("embedding").to_pylist(), np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        first = np.flatnonzero(block == block.min())
        second = np.flatnonzero(block != block.min())
        alone = table.column("single")[0].as_py()
        if not alone and not len(second):
            return schema.empty_table()
        i, j = linked_pairs(x, first, first if alone else second, cosine)
        if alone:
            i, j = i[i != j], j[i != j]
        else:
            i, j = np.concatenate([i, j]), np.concatenate([j, i])
        links = np.bincount(i, copies[j], len(ids)).astype(np.int64)
        order = np.argsort(ids)
        near = np.empty(len(ids), np.int64)
        near[order] = np.arange(len(ids))
        while True:
            lower = near.copy()
            np.minimum.at(lower, i, near[j])
            if (lower == near).all():
                break
            near = lower
        rows = np.unique(i)
        return pa.table([ids[rows], links[rows], ids[order][near[rows]]], schema=schema)

    return compare


def place(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``cell`` (the nearest centre of its label, else 0) and ``far`` (distances to all centres)."""
    sizes = vectors.groupBy("space").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
    large = sizes.orderBy(F.desc("n"), "space").limit(CENTRED_LABELS)
    rank = F.row_number().over(Window.partitionBy("space").orderBy(F.xxhash64("vec")))
    chosen = vectors.join(large, "space").withColumn("rank", rank).where(F.col("rank") <= F.least(F.lit(CENTRES), F.ceil(F.col("n") / BLOCK)))
    unit = lambda x: np.asarray(x, np.float64) / np.linalg.norm(np.asarray(x, np.float64))
    centres: dict[tuple, list[np.ndarray]] = {}
    for row in chosen.select("space", "embedding").orderBy("space", "rank").collect():
        centres.setdefault(tuple(row.space), []).append(unit(row.embedding))
    shared = vectors.sparkSession.sparkContext.broadcast({k: np.stack(v) for k, v in centres.items()})

    def nearest(batches):
        for batch in batches:
            far: list[list[float]] = []
            for space, vector in zip(batch.column("space").to_pylist(), batch.column("embedding")):
                c = shared.value.get(tuple(space.values()))
                far.append([] if c is None else distances(unit(vector.values.to_numpy())[None], c)[0].tolist())
            cell = [int(np.argmin(f)) if f else 0 for f in far]
            yield pa.record_batch([*batch.columns, pa.array(cell, pa.int32()), pa.array(far, pa.list_(pa.float64()))], names=[*batch.schema.names, "cell", "far"])

    return vectors.mapInArrow(nearest, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in vectors.schema)}, cell int, far array<double>")


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links and classes of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors of one label are linked if their cosine, in double precision, is at least
    ``cosine``. Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable by links) and ``kept``
    (``vec_id = component_id``). A null label, and a vector that is null, empty, zero or
    has null or non-finite components, has no links; nor have vectors of different length.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")) & ~F.isnan(v))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, F.struct("label", F.size("embedding").alias("size"))).alias("space"), "embedding")
    rows = rows.select("*", F.xxhash64("embedding").alias("k1"), F.hash("embedding").alias("k2"))
    # Equal vectors are compared once.
    distinct = rows.where("space is not null").groupBy("space", "k1", "k2").agg(
        F.min("vec_id").alias("vec"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    )
    distinct = saved(distinct, "vectors")
    placed = saved(place(distinct.select("space", "vec", "copies", "embedding")), "placed")

    # Cells become blocks of bounded size; a cell's ball covers all its blocks.
    cells = placed.groupBy("space", "cell").agg(F.count(F.lit(1)).alias("n"), F.max(F.get("far", F.col("cell"))).alias("radius"))
    cells = cells.withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int"))
    spaces = cells.groupBy("space").agg(F.collect_list(F.struct("cell", "parts", "radius")).alias("cells"), F.sum("n").alias("all"))
    here = placed.join(spaces.where("all > 1"), "space").withColumn(
        "own", F.filter("cells", lambda c: c["cell"] == F.col("cell"))[0]
    )
    part = F.pmod(F.xxhash64(F.lit(7), "vec"), F.col("own.parts")).cast("int")
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK
    close = lambda c: F.coalesce(F.get("far", c["cell"]) <= c["radius"] + reach, F.lit(True))
    code = lambda cell, number: cell.cast("long") * (1 << 32) + number
    others = F.flatten(
        F.transform(
            F.filter("cells", close), lambda c: F.transform(F.sequence(F.lit(0), c["parts"] - 1), lambda p: code(c["cell"], p))
        )
    )
    sent = here.select("space", "vec", "copies", "embedding", code(F.col("cell"), part).alias("block"), F.explode(others).alias("with"))
    tasks = sent.select(
        "space", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"), "vec", "copies", "embedding", "block", (F.col("block") == F.col("with")).alias("single")
    )
    found = saved(tasks.groupBy("space", "a", "b").applyInArrow(compare_blocks(cosine), "vec long, n long, near long"), "found")

    classes = components(found.select(F.col("vec").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("vec").agg(F.sum("n").alias("n"))
    known = distinct.join(links, "vec", "left").join(classes, F.col("vec") == F.col("node"), "left").select(
        "space", "k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component_id")
    )
    out = rows.drop("embedding").join(known, ["space", "k1", "k2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
