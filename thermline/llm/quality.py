"""Line-first cleaning of documents.

Every line is judged on its own, in proportion to its length: too many odd marks,
menu separators or boilerplate phrases fail it. Failed lines are removed, and a document that loses
too much of its text that way is rejected. Base counts over the whole text reject
very short and very repetitive documents as well. Everything is a per-row
expression: no shuffle, no Python, and the cost is in proportion to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Marks that running text uses rarely; brackets, quotes, dashes, sentence marks and all kinds of spaces are fine,
# but not exclamation marks in a row.
ODD_MARKS = r"[^\p{L}\p{M}\p{N}\p{Z}\p{Pi}\p{Pf}\p{Pd}\s.,;:!?¡¿…'\"‚„()/@_،؛؟।、。，！？：；「」『』]|!(?=!)"
# Guillemets are quotes in many languages, so they do not count as separators.
SEPARATORS = r"[|•·]"
# A line is a navigation bar with three separators or more, at least one in so many characters.
MENU_ITEM = 40
# A line is boilerplate with at least one phrase in so many characters.
NOTICE = 100
# Phrases of page furniture rather than prose.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|"
    r"enable javascript|click here|skip to (main )?content|lorem ipsum|back to top|sign up for our newsletter)\b"
)


def pack(windows: Column) -> Column:
    """The hashes in ascending order, each carrying its window's position.

    A hash gives up its last digits (in base of the array's size) for the
    position, so sorting plain longs brings equal windows together.
    """
    n, high = F.size(windows), lambda h: F.shiftrightunsigned(h, 2)
    return F.sort_array(F.transform(windows, lambda h, i: high(h) - high(h) % n + i))


def repeated_positions(packed: Column) -> Column:
    """Sorted start positions of the windows that occur twice or more."""
    n = F.size(packed)
    both = lambda x, y: F.when(x - x % n == y - y % n, F.array(x % n, y % n))
    pairs = F.zip_with(packed, F.slice(packed, 2, n), both)
    return F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))


def failed_line(line: Column) -> Column:
    """True for a line that is punctuation noise, a navigation bar or boilerplate."""
    marks = F.regexp_count(line, F.lit(ODD_MARKS))
    separators = F.regexp_count(line, F.lit(SEPARATORS))
    navigation = (separators >= 3) & (separators * MENU_ITEM >= F.length(line))
    # Only lines with a phrase have theirs counted.
    boilerplate = line.rlike(BOILERPLATE) & (F.regexp_count(line, F.lit(BOILERPLATE)) * NOTICE >= F.length(line))
    return (marks * 20 > F.length(line)) | navigation | boilerplate


def assess(docs: DataFrame, min_words: int = 50, max_repeated: int = 50, max_lost: float = 0.3) -> DataFrame:
    """Counts, cleaned text and verdict for each row of ``docs`` (``text``).

    Returns ``row`` (the input row as a struct, so that no column name clashes),
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``lost`` (the share of the text's
    characters in removed lines), ``clean_text`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated``
    per cent of them in three-word windows found twice or more. ``kept`` is false
    for those and where ``lost`` exceeds ``max_lost``. A null or empty text has
    zero counts and is rejected; its clean text is empty. Repeated rows are judged
    alike, each on its own.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    split = docs.select(F.struct("*").alias("row")).select(
        "row",
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.split(text, "\n").alias("lines"),
    )
    counted = split.select(
        "row",
        "words",
        "lines",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a + F.length(w)).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter("lines", has_word).alias("full_lines"),
        F.filter("lines", lambda line: ~failed_line(line)).alias("clean_lines"),
    )
    hashes = counted.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windows = hashes.withColumn(
        "windows",
        F.slice(F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2))), 1, F.greatest(F.size("hashes") - 2, F.lit(0))),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    n_words, clean = F.col("n_words"), F.array_join("clean_lines", "\n")
    covered = F.transform("positions", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("positions", j + 1) - p, F.lit(3))))
    judged = (
        windows.withColumn("packed", F.when(repeats, pack(F.col("windows"))))
        .withColumn("positions", repeated_positions(F.col("packed")))
        .select(
            "row",
            "n_words",
            "word_chars",
            "n_symbols",
            (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
            clean.alias("clean_text"),
        )
    )
    lost = F.when(F.length(text) > 0, 1 - F.length("clean_text") / F.length(text)).otherwise(0.0)
    base_failed = (n_words < min_words) | (100 * F.col("n_repeat_words") > max_repeated * n_words)
    return judged.withColumn("base_failed", base_failed).withColumn("lost", lost).withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines, in the columns of ``docs``.

    ``n_chars``, where there is one, is set to the new length.
    """
    # A filter on ``kept`` would be pushed below the counts and repeat them many times over.
    judged = F.array(F.struct("row", "clean_text", "kept"))
    kept = assess(docs).select(F.inline(F.filter(judged, lambda d: d["kept"])))
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return kept.select([new.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
