"""Helpers shared by the corpus operators."""

from __future__ import annotations

import contextlib
import string
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermline.session import new_work_dir

# Folders written by `saved` within the innermost `work_files` block.
MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextlib.contextmanager
def work_files(spark: SparkSession) -> Iterator[None]:
    """Remove what :func:`saved` writes within the block when it ends.

    Results that build on it must be written before that.
    """
    made: list[str] = []
    outer = MADE.set(made)
    try:
        yield
    finally:
        MADE.reset(outer)
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later stages start from the files, so a lost executor never repeats the
    work before them, and an expensive or order-dependent step runs once.
    """
    path = new_work_dir(df.sparkSession, name)
    made = MADE.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (``a``, ``b``).

    Returns ``node`` and ``component`` (the smallest node of its component) for
    every node of a link between two different nodes. In each pass every node moves to
    the neighbour with the most links (ties in a random order, anew in each pass), and
    the links are redrawn between the nodes that remain: a star closes in one pass, and
    a long chain shrinks by a constant factor per pass.
    """
    edges = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    owner, seed = None, 0
    while not edges.isEmpty():
        seed += 1
        both = edges.select("a", "b").union(edges.select("b", "a"))
        weight = both.groupBy(F.col("b").alias("to")).agg(F.count(F.lit(1)).alias("n"))
        near = both.union(weight.select("to", "to")).join(weight, F.col("b") == F.col("to"))
        step = near.groupBy(F.col("a").alias("old")).agg(F.min(F.struct(-F.col("n"), F.xxhash64(F.lit(seed), "b"), F.col("b"))).alias("best"))
        step = saved(step.select("old", F.col("best.b").alias("new")), "steps")
        moved = lambda name, to: step.select(F.col("old").alias(name), F.col("new").alias(to))
        edges = saved(
            edges.join(moved("a", "x"), "a").join(moved("b", "y"), "b").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links",
        )
        if owner is None:
            owner = moved("node", "root")
        else:
            owner = owner.join(step, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))
    if owner is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    owner = saved(owner, "nodes")
    return owner.join(owner.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    # Texts of ASCII characters alone take the faster way.
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
