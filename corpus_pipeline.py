"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the one before it
kept, and returns the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.line_dedup import remove_repeated_lines
from silverline.llm.packing import pack_documents
from silverline.llm.queries import default_tokenizer
from silverline.llm.simhash_dedup import near_duplicates
from silverline.llm.source_mixing import mix_sources, mixed_documents
from silverline.llm.toxicity import fit_toxicity, score_toxicity
from silverline.sources.tables import read_table, save


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents whose expected severity of toxic language is too high."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).where(~F.col("rejected")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts multi-line passages that occur in earlier documents out of the texts."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicate texts.

    Rows that share its ``doc_id`` stay too. Documents without an id stay if any of them is a first.
    """
    first = near_duplicates(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("first"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi")


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes from each source what its weight allows; a text holds the words taken, repeats included.

    Rows are numbered and written first, so that each is a document of its own whatever its id.
    """
    row = "_row" + "_" * max(map(len, docs.columns))
    numbered = save(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    return mixed_documents(numbered, mix_sources(numbered, row=row), row).select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the texts and places them in training sequences."""
    return pack_documents(docs, default_tokenizer(), with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as a table that the next one reads."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
