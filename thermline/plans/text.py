"""Jobs over free text: tokens, word counts and line lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermline.operators import text
from thermline.session import new_work_dir
from thermline.sinks.text import read_lines, tuple_text, write_lines
from thermline.sources.tables import read_table, text_lines

# Tokens as split by Java's String.split(" "), written for DuckDB: trailing
# spaces are removed first, an all-space line gives no tokens.
TOKENS_SQL_CTE = """
tokens AS (
  SELECT path, line_no, CAST(r.i - 1 AS INTEGER) AS pos, l.parts[r.i] AS word
  FROM (SELECT path, line_no,
               CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(value, ' '), ' ') END AS parts
        FROM text_lines) l,
       range(1, len(l.parts) + 1) r(i)
)
"""


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every text line: path, line_no, pos, word."""
    return text.tokenize(text_lines(spark, tables_dir))


TOKENIZE_WORDS_SQL = "WITH " + TOKENS_SQL_CTE + "SELECT path, line_no, pos, word FROM tokens"


def batch_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over all text lines, written as ``(word,count)`` text files
    sorted by count inside each file, and read back from that output."""
    counts = text.sort_within_partitions(text.line_word_count(text_lines(spark, tables_dir)))
    out = new_work_dir(spark, "batch_word_count")
    write_lines(counts.select(tuple_text(F.col("word"), F.col("count")).alias("line")), "line", out)
    parsed = read_lines(spark, out).select(
        F.regexp_extract("value", r"(?s)^\((.*),([0-9]+)\)$", 1).alias("word"),
        F.regexp_extract("value", r"(?s)^\((.*),([0-9]+)\)$", 2).cast("bigint").alias("count"),
    )
    return parsed


WORD_COUNT_SQL = "WITH " + TOKENS_SQL_CTE + "SELECT word, count(*) AS count FROM tokens GROUP BY word"


def sort_counts_within_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts sorted by count descending inside each partition, with the
    partition index and in-partition position of every row."""
    counts = text.sort_within_partitions(text.line_word_count(text_lines(spark, tables_dir)))
    return text.with_partition_position(counts)


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the lines of all documents."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return text.line_word_count(text.document_lines(docs))


DOCUMENTS_WORD_COUNT_SQL = """
WITH d AS (
  SELECT doc_id, replace(text, chr(13) || chr(10), chr(10)) AS t FROM documents WHERE text IS NOT NULL
), l AS (
  SELECT doc_id, unnest(string_split(CASE WHEN suffix(t, chr(10)) THEN t[1:-2] ELSE t END, chr(10))) AS value
  FROM d
), tok AS (
  SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word FROM l
  WHERE NOT (value <> '' AND rtrim(value, ' ') = '')
)
SELECT word, count(*) AS count FROM tok GROUP BY word
"""


def line_nonspace_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-16 length of every text line without its spaces."""
    return text.nonspace_length(text_lines(spark, tables_dir))


LINE_NONSPACE_LENGTH_SQL = r"""
SELECT path, line_no,
       CAST(length(replace(value, ' ', ''))
            + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM text_lines
"""


def running_word_count_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of every token's word in (path, line_no, pos) order."""
    toks = text.tokenize(text_lines(spark, tables_dir))
    return text.running_word_count(toks).select("path", "line_no", "pos", "word", "count")


RUNNING_WORD_COUNT_SQL = (
    "WITH "
    + TOKENS_SQL_CTE
    + """SELECT path, line_no, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY path, line_no, pos) AS count FROM tokens"""
)


USER_FLAT_MAP_TOKENS_SQL = "WITH " + TOKENS_SQL_CTE + "SELECT path, line_no, pos, word, 1 AS n FROM tokens"


# The same results, stated for the jobs registered from this module.
BATCH_WORD_COUNT_SQL = WORD_COUNT_SQL
