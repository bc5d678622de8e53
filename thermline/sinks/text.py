"""Text-file outputs and their exact read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line_col: str, path: str) -> None:
    """Write one text line per row (``line_col``); lines are separated by LF only."""
    df.select(F.col(line_col).alias("value")).write.option("lineSep", "\n").mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines written by :func:`write_lines`, splitting at LF only."""
    return spark.read.option("lineSep", "\n").text(path)


def tuple_text(*cols) -> F.Column:
    """``(a,b,…)``: the text form of a tuple record."""
    parts = [F.coalesce(c.cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
