"""The operators applied to whole tables of ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.embedding_dedup import link_similar, usable
from silverline.llm.language_id import fit_languages, predict_language
from silverline.llm.lexical_search import rank_documents
from silverline.llm.line_dedup import remove_repeated_lines
from silverline.llm.lm_scoring import score_texts
from silverline.llm.packing import pack_documents
from silverline.llm.simhash_dedup import near_duplicates
from silverline.llm.source_mixing import mix_sources, words_taken
from silverline.llm.substring_dedup import remove_repeated_spans
from silverline.llm.topk_search import top_matches
from silverline.llm.toxicity import fit_toxicity, score_toxicity
from silverline.llm.warc import archive_pages
from silverline.sources.tables import read_table

FOLDS = 7
HELD_OUT_FOLD = 2
TUNING_FOLD = 3
LANGUAGE_FOLDS = 3
LANGUAGE_HELD_OUT = 1
SEARCH_EVERY = 50
MATCHES = 5


def default_tokenizer() -> str:
    """The word-based tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in 20-word windows seen earlier, and the digest of the rest."""
    return remove_repeated_spans(read_table(spark, tables_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model and word-frequency scores of each document; a seventh of them is held out."""
    fold = f"crc32(CAST(doc_id AS STRING)) % {FOLDS}"
    return score_texts(read_table(spark, tables_dir, "documents"), f"{fold} = {HELD_OUT_FOLD}", f"{fold} = {TUNING_FOLD}")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    return words_taken(mix_sources(read_table(spark, tables_dir, "documents")))


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without multi-line passages that occur in earlier ones."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in each document, learned from the labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).drop("text")


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints lie within two bits, step by step."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 4,096 tokens."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer(), with_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embedding vectors linked by a cosine of at least 0.95."""
    return link_similar(read_table(spark, tables_dir, "embeddings"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What web archives written from the pages hold for each page."""
    found = archive_pages(read_table(spark, tables_dir, "pages")).where("problem IS NULL")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all, by inner product of 8-bit components."""
    rows = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("values"))
    zero = F.coalesce((F.size("values") > 0) & F.forall("values", lambda x: x == 0), F.lit(False))
    scaled = F.transform("values", lambda x: F.floor(x * 256).cast("double"))
    rows = rows.where(usable(F.col("values")) | zero).select("id", scaled.alias("values"))
    found = top_matches(rows.where(f"id % {SEARCH_EVERY} = 0"), rows, MATCHES)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document's text, learned from two thirds of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS == LANGUAGE_HELD_OUT
    model = fit_languages(docs.where(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
