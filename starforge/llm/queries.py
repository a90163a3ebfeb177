"""Corpus jobs over the tables of a data folder, one function for each.

Every function takes the session and the folder, applies one operator to a
whole table and returns its result, with digests in place of large contents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontamination import find_contamination
from starforge.llm.infilling import fill_in_middle, restored_text
from starforge.llm.line_spread import remove_shared_lines
from starforge.llm.mixing import mix_documents, text_kind
from starforge.llm.near_duplicates import near_duplicates
from starforge.llm.near_vectors import near_vectors
from starforge.llm.repetition import repetition_rules
from starforge.llm.search import build_index, search
from starforge.llm.sharding import balanced_shards
from starforge.llm.storage import Workspace
from starforge.llm.token_counts import count_tokens
from starforge.llm.token_files import tokenize_to_files
from starforge.llm.toxicity import FOLDS, fit_toxicity, score_toxicity
from starforge.llm.warc import read_archives, write_archives
from starforge.sources.tables import read_input

TOKEN_LIMIT = 512
END_OF_DOCUMENT = 2


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read the archives back: one row per record.

    `payload_bytes` is the length of the page's whole html; a revisit has it
    from the response with the same digest.
    """
    space = Workspace(spark)
    files = space.store(write_archives(read_input(spark, data_dir, "pages"), f"{space.path}/archives"), "manifest")
    files = files.repartition(max(1, files.count()))
    records = space.store(read_archives(spark, files).withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload", "url"), "records")
    lengths = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("length"))
    return records.join(lengths, "payload_digest").select(
        "page_id", F.coalesce("payload_bytes", "length").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def score_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and quality verdict of every document."""
    return repetition_rules(read_input(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into shards of nearly equal size."""
    shards = balanced_shards(read_input(spark, data_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def remove_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return remove_shared_lines(read_input(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain benchmark passages, and how much of them.

    A document is contaminated if such passages hold a twentieth of its words.
    """
    found = find_contamination(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def is_contaminated() -> F.Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(read_input(spark, data_dir, "documents"), shingle_words=4)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 512."""
    counts = count_tokens(read_input(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a classifier trained on the labels."""
    docs = read_input(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    scores = score_toxicity(docs, fit_toxicity(docs, read_input(spark, data_dir, "labels")))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def write_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    return tokenize_to_files(read_input(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and decision of every document under evened-out shares."""
    margins = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_kind()}
    mixed = mix_documents(read_input(spark, data_dir, "documents"), margins)
    return mixed.select("document.doc_id", *margins, "n_tokens", "probability", "sampled")


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the output
    and of the text rebuilt from it."""
    cut = fill_in_middle(read_input(spark, data_dir, "documents"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256")
    )


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(build_index(read_input(spark, data_dir, "documents")), read_input(spark, data_dir, "benchmark"))


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_vectors(read_input(spark, data_dir, "embeddings"))
