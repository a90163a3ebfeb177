"""Prepares a training corpus from raw documents, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
data folder with the labels and benchmarks. All but the last return documents
with unchanged columns; the last returns what the token files hold. Filters
judge every row by itself, also rows without a doc_id or with a repeated one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontamination import find_contamination
from starforge.llm.mixing import mix_documents, text_kind
from starforge.llm.near_duplicates import near_duplicates
from starforge.llm.queries import END_OF_DOCUMENT, is_contaminated, tokenizer_file
from starforge.llm.storage import Workspace
from starforge.llm.token_files import tokenize_to_files
from starforge.llm.toxicity import fit_toxicity, score_toxicity
from starforge.sources.tables import read_input


def numbered(docs: DataFrame) -> DataFrame:
    """(number, document) for every row of `docs`, a scan of files.

    A row is numbered by its place in the files, so its number stays the same each time it is read.
    """
    rows = docs.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"), F.struct(*docs.columns).alias("document"))
    files = sorted(r.path for r in rows.select("path").distinct().collect())
    places = docs.sparkSession.createDataFrame(list(enumerate(files)), "file long, path string")
    return rows.join(F.broadcast(places), "path").select((F.shiftleft("file", 40) + F.col("row")).alias("number"), "document")


def without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`docs` without the rows that `rejected` returns.

    It sees each text under a number of its own. Rejected numbers are stored, so that the planner
    knows their size when it joins. Documents are stored only if they aren't read from files.
    """
    space = Workspace(docs.sparkSession)
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = space.store(docs, "documents")
    rows = numbered(docs)
    numbers = space.store(rejected(rows.select(F.col("number").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("number")), "rejected")
    return rows.join(numbers, "number", "left_anti").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the classifier calls toxic."""
    network = fit_toxicity(docs, read_input(spark, data_dir, "labels"))
    return without(docs, lambda rows: score_toxicity(rows, network).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without(docs, lambda rows: near_duplicates(rows).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain benchmark passages."""
    benchmark = read_input(spark, data_dir, "benchmark")
    return without(docs, lambda rows: find_contamination(rows, benchmark).where(is_contaminated()))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and kinds of text are more even."""
    margins = {"source": F.col("source"), "lang": F.col("lang"), "topic": text_kind()}
    return mix_documents(docs, margins).where("sampled").select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the remaining documents to token files."""
    return tokenize_to_files(docs, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, storing each result."""
    space = Workspace(spark)
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = space.store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
