"""The corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermline.llm import chat, contamination, language, minhash, mixing, packing, quality, repeats, resampling, urls, vectors, warc

ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]

# Shorter than 50 words of most languages, so that a repeated passage of that length is found.
REPEATED_BYTES = 250


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: documents that pass the quality rules, without their failed lines."""
    return quality.keep_clean(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: one row of each near-duplicate class, the one with the smallest document id."""
    # Ids may be missing or come twice, so a row goes by a hash of all it holds, and equal rows are one.
    held = [*docs.columns, *[F.col(c).isNull() for c in docs.columns]]
    rows = docs.select(F.xxhash64(*held).alias("key"), F.struct("*").alias("row"))
    classes = minhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), "class_id")
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first")
    kept = ids.distinct().join(classes.distinct(), "key").groupBy("class_id").agg(first).select("first.key")
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: documents without long strings that repeat; a document with no byte left goes."""
    cut = repeats.remove_repeats(docs, REPEATED_BYTES)
    # A cut may fall inside a character, whose other bytes go as well.
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(repeats.whole_characters(F.col("kept")))
    left = cut.where("n_removed < n_bytes").select("row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return left.select([new.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def balance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: a sample with the corpus's target shares."""
    return mix(docs).select("row.*")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: the documents' pieces in training sequences."""
    return pieces(docs)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts and the cleaning verdict of every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost"]
    return quality.assess(table(spark, sf_dir, "documents")).select("row.doc_id", *counts)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An allow or block verdict for every page's URL."""
    return urls.judge(table(spark, sf_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def balanced_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Half the corpus, flattened over sources and balanced over languages and genres."""
    docs = table(spark, sf_dir, "documents")
    return mix(docs).select("row.doc_id", "tokens", "mix_source", "mix_lang", "mix_topic", "p")


def mix(docs: DataFrame) -> DataFrame:
    """:func:`mixing.sample` with the corpus's target shares."""
    margins = {"mix_source": F.col("source"), "mix_lang": F.col("lang"), "mix_topic": mixing.genre(F.col("text"))}
    targets = {"mix_source": 0.5, "mix_lang": {"en": 0.5, "de": 0.2, "fr": 0.2}, "mix_topic": {"prose": 0.95}}
    return mixing.sample(docs, margins, targets, keep=0.5)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 4,096 tokens."""
    return pieces(table(spark, sf_dir, "documents"))


def pieces(docs: DataFrame) -> DataFrame:
    """:func:`packing.pack` with a checksum in place of the token ids."""
    packed = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 400 bytes."""
    cut = repeats.remove_repeats(table(spark, sf_dir, "documents"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    fold = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 5
    parser = language.learn(docs.where(fold("doc_id") != 0))
    return language.identify(docs, parser).select("doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return minhash.near_duplicates(table(spark, sf_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and class of every embedding among those of its label."""
    return vectors.near_duplicates(table(spark, sf_dir, "embeddings"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives and read back through their merged index."""
    return warc.archive(table(spark, sf_dir, "pages"))


def rendered_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every turn of every conversation with its repaired role, ready for training."""
    return chat.render(table(spark, sf_dir, "conversations"))


def target_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words look like the benchmark's."""
    return resampling.resample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is benchmark text, with a checksum of the items it holds."""
    found = contamination.contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.col("n_hit").cast("long"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
