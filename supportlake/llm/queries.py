"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and reads ``{tables_dir}/{table}.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.llm.archives import payload_report, read_captures, write_captures
from supportlake.llm.language import identify_languages, train_language_model
from supportlake.llm.language_model import score_texts
from supportlake.llm.main_text import main_texts, train_block_weights
from supportlake.llm.mixing import mix_sources, word_count
from supportlake.llm.near_duplicates import near_duplicates
from supportlake.llm.nearest_vectors import nearest_vectors
from supportlake.llm.ranked_search import build_text_index, search_text_index
from supportlake.llm.repeated_passages import repeated_passages
from supportlake.llm.resampling import resample
from supportlake.llm.sentencepiece import decode_documents, encode_documents, load_piece_model
from supportlake.session import new_run_dir
from supportlake.storage import save_table


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(docs, word_count(F.col("text")), weights=(5, 2, 1), share=1.5, copies=2).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def subword_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's subword tokens and the text they decode to; the model is in the folder ``TOKENIZER_DIR`` names."""
    model = load_piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return decode_documents(encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), model), model)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 stored vectors closest to every twentieth one, by inner product."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, from a model that has not seen the fifth of the documents marked ``held_out``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "langs", "shares")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return main_texts(pages, train_block_weights(pages))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every web page, read the archives back and report each page's payload."""
    folder = new_run_dir(spark, "archived_pages")
    write_captures(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return payload_report(save_table(read_captures(spark, folder, payloads=False), f"{folder}-captures"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable each document is to a language model of all documents."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, from a full-text index of all documents."""
    index = save_table(build_text_index(spark.read.parquet(f"{tables_dir}/documents.parquet")), new_run_dir(spark, "text_index"))
    return search_text_index(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), k=10)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of the documents that looks most like the benchmark texts, by word frequencies."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur anywhere else."""
    found = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
