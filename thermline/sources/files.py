"""Text files as lines with their file path and 1-based line number.

Landed gateway files and free-text files are read whole (one row per file)
and cut into lines at LF, so every line keeps its file and position, which
the plain text source does not provide. A carriage return before the LF stays
part of the line (gateways send Windows line ends); a final LF adds no line.
A file must fit in one task, which holds for landed files and documents.
The same functions serve batch reads and streams (each new file read once).

:func:`read_large_text_lines` is for files of any size: many tasks read one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def lines_of_files(files: DataFrame) -> DataFrame:
    """``path``, ``line_no``, ``value`` from a whole-text frame (``value`` = file text)."""
    text = F.col("value")
    body = F.when(text.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(text)
    return files.select(
        F.col("_metadata.file_path").alias("path"), F.posexplode(F.split(body, "\n", -1)).alias("line_no", "value")
    ).select("path", (F.col("line_no") + 1).cast("long").alias("line_no"), "value")


def read_text_lines(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """All files below ``folder`` (optionally matching ``file_glob``) as lines."""
    # format("text").load: the .text() shortcut would reset wholetext to its default.
    r = spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    return lines_of_files(r.load(folder))


def read_large_text_lines(spark: SparkSession, folder: str, work: str, file_glob: str | None = None) -> DataFrame:
    """As :func:`read_text_lines`, for files that are too large for one task.

    Spark cuts a file into byte ranges. The lines are written once to ``work``, a new
    folder, with their range and place in it; the ranges' line counts, summed in order, then
    give every line its number. A byte-order mark at the beginning of a file is dropped.
    """
    r = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    # Within a task these ids rise by one from line to line.
    at = F.monotonically_increasing_id().alias("id")
    part = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")]
    r.load(folder).select(*part, at, "value").write.parquet(work)
    lines = spark.read.parquet(work)
    ranges = lines.groupBy("path", "start").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranges.select("path", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(numbered, ["path", "start"]).select("path", (F.col("id") + F.col("shift")).alias("line_no"), "value")


def stream_text_lines(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Files landing in ``folder`` as a stream of lines; each file is read once,
    at most ``max_files_per_trigger`` files per micro-batch."""
    r = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    return lines_of_files(r.load(folder))
