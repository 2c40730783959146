"""From raw documents to training tokens, in four stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read back as the next one's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.llm.language import keep_known_languages, train_language_model
from supportlake.llm.mixing import mixed_documents, word_count
from supportlake.llm.near_duplicates import drop_near_duplicates
from supportlake.llm.sentencepiece import encode_documents, load_piece_model
from supportlake.session import new_run_dir
from supportlake.storage import save_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: no text, or no letter in it."""
    return keep_known_languages(docs, train_language_model(docs))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take the sources in proportion to their weights; documents taken twice are there twice."""
    return mixed_documents(docs, word_count(F.col("text")), weights=(5, 2, 1), share=1.5, copies=2)


def subword_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts with the model ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return encode_documents(docs, load_piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("language", known_language),
    ("near duplicates", no_near_duplicates),
    ("mixing", mixed_sources),
    ("tokens", subword_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns ``doc_id, n_tokens, tokens``."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_run_dir(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        docs = save_table(stage(spark, docs, tables_dir), f"{folder}/{place}")
    return docs
