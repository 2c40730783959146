"""Keeping the knowledge index in step with the knowledge-base files and manifest.

A document is re-chunked only if its signature (title, type and content)
changed; passages of unchanged documents are kept as they are, with their
chunk ids and vectors. Vectors are reused for any passage whose text hash
is already in the index, so only new passage texts are encoded. The result
equals a rebuild over the current documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.operators.chunking import chunk_documents
from supportlake.operators.indexes import KB_INDEX_COLUMNS, text_hash
from supportlake.operators.search import with_vectors

DOC_STATE_SCHEMA = "doc_id string, signature string"


def signature(df: DataFrame) -> DataFrame:
    parts = [F.coalesce(F.concat(F.lit("+"), F.col(c)), F.lit("-")) for c in ("doc_title", "doc_type", "content")]
    return df.withColumn("signature", F.sha2(F.concat_ws("\u0001", *parts), 256))


def sync_kb_index(prev_index: DataFrame, prev_docs: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new index, new document signatures) for the current ``docs``."""
    cur = signature(docs)
    same = cur.select("doc_id", "signature").join(prev_docs, ["doc_id", "signature"], "left_semi")
    kept = prev_index.join(same.select("doc_id"), "doc_id", "left_semi")
    changed = cur.join(same.select("doc_id"), "doc_id", "left_anti")
    chunks = chunk_documents(changed.select("doc_id", "doc_title", "doc_type", "content")) \
        .withColumn("text_sha256", text_hash(F.col("chunk")))
    known = prev_index.select("text_sha256", "vector", "norm").dropDuplicates(["text_sha256"])
    reused = chunks.join(known, "text_sha256", "inner")
    fresh = with_vectors(chunks.join(known.select("text_sha256"), "text_sha256", "left_anti"), "chunk")
    # A union takes the column metadata of its first part, and that of new vectors names the encoder.
    new_index = (fresh.select(*KB_INDEX_COLUMNS)
                 .unionByName(reused.select(*KB_INDEX_COLUMNS))
                 .unionByName(kept.select(*KB_INDEX_COLUMNS)))
    return new_index, cur.select("doc_id", "signature")


def empty_index(spark) -> tuple[DataFrame, DataFrame]:
    idx = spark.createDataFrame([], "doc_id string, position int, chunk_id string, doc_title string, "
                                    "doc_type string, chunk string, text_sha256 string, vector array<float>, "
                                    "norm double")
    return idx, spark.createDataFrame([], DOC_STATE_SCHEMA)
