"""Knowledge-base files and their hand-kept manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.functions.rows import least_row_per_key

MANIFEST_ORDER = ["doc_title", "doc_type", "path"]


def files_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Markdown files below ``folder`` as ``(path, content, size_bytes, modified_at)``."""
    return (spark.read.option("recursiveFileLookup", "true")
            .text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"),
                    F.col("_metadata.file_size").alias("size_bytes"),
                    F.col("_metadata.file_modification_time").alias("modified_at")))


def normalise_newlines(content):
    """CR LF pairs, then lone CRs, become LF (what text-mode file reading does)."""
    return F.regexp_replace(F.regexp_replace(content, "\r\n", "\n"), "\r", "\n")


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """One manifest row per doc_id: the least by (doc_title, doc_type, path), NULLs last."""
    return least_row_per_key(manifest.select("doc_id", "doc_title", "doc_type", "path"),
                             ["doc_id"], MANIFEST_ORDER)


def load_documents(manifest: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, all manifest entries whose file is missing).

    A document is a manifest entry whose path equals a landed file's path
    exactly; its content has normalised line endings and is otherwise untouched.
    """
    entries = manifest_entries(manifest)
    f = files.select("path", "content")
    docs = (entries.join(f, "path", "inner")
            .select("doc_id", "doc_title", "doc_type", normalise_newlines(F.col("content")).alias("content")))
    missing = (manifest.select("doc_id", "doc_title", "doc_type", "path").distinct()
               .join(f.select("path"), "path", "left_anti").select("doc_id", "doc_title", "doc_type", "path"))
    return docs, missing


def file_audit(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Every path in the manifest or among the files, with presence on each side."""
    m = manifest.groupBy("path").agg(F.min("doc_id").alias("doc_id"),
                                     F.count(F.lit(1)).alias("entries"))
    f = files.groupBy("path").agg(F.max("size_bytes").alias("size_bytes"))
    j = m.join(f.withColumn("_f", F.lit(True)), "path", "full_outer")
    return j.select("path", "doc_id",
                    F.col("entries").isNotNull().alias("in_manifest"),
                    F.coalesce(F.col("_f"), F.lit(False)).alias("file_present"),
                    F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
                    "size_bytes")
