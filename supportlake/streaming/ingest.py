"""Incremental, exactly-once loading of landed CSV files.

Lines arrive as a stream, either from the landing log table or from CSV
files read whole (:func:`file_lines_stream`). Spark's state store remembers which
lines have come, so none is loaded twice. Each micro-batch parses its lines by
their files' headers, and commits the accepted rows of each table, the rejected
lines and an outcome per file together. A file may arrive in parts: its header is
kept for the batches that bring the rest, and lines that come before their header
wait for it. Of earlier batches only headers, one row per file, and lines that
still wait are read again. A rerun with no new lines adds nothing; a replayed
batch writes nothing new.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.schemas import TABLE_COLUMNS, struct_of
from supportlake.sources import landed_csv
from supportlake.storage import committed_attempt, write_attempt
from supportlake.streaming.batches import Batch, batch_dir, complete_batches, read_all, read_batches, stream_name

LINE_SCHEMA = "file_path string, line_no int, line string, landed_at timestamp"
FILE_SCHEMA = "file_path string, kind string, landed_at timestamp, rows_loaded bigint, rows_rejected bigint"
HEADER_SCHEMA = "file_path string, header string"
KEYS = ["file_path", "line_no"]
KEY_SCHEMA = "file_path string, line_no int"


def line_table_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def file_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of CSV files landing below ``folder``, each file read whole."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select(F.col("_metadata.file_path").alias("file_path"),
                                       F.col("_metadata.file_modification_time").alias("landed_at"), "value")
    return landed_csv.explode_lines(files)


def table_schema(kind: str) -> str:
    return struct_of(TABLE_COLUMNS[kind]).simpleString()[len("struct<"):-1].replace(":", " ") + \
        ", file_path string, line_no int"


def _open_lines(lines: DataFrame, stream: str, earlier: list[Batch]) -> DataFrame:
    """The batch's lines and those that still wait for a header, without lines that other streams have loaded.

    A stream's first batch takes over the lines that wait in other streams, so later batches leave them out.
    """
    spark, lines = lines.sparkSession, lines.select("file_path", "line_no", "line", "landed_at")
    own = [b for b in earlier if b.stream == stream]
    others = [b for b in earlier if b.stream != stream]
    waiting = read_batches(spark, own[-1:], LINE_SCHEMA, "waiting")
    if others:
        loaded = read_batches(spark, others, KEY_SCHEMA, "lines")
        newest = list({b.stream: b for b in others}.values())
        left = read_batches(spark, newest, LINE_SCHEMA, "waiting").join(loaded, KEYS, "left_anti").dropDuplicates(KEYS)
        lines = lines.join(loaded.unionByName(left.select(*KEYS)), KEYS, "left_anti")
        waiting = waiting if own else left
    return lines.unionByName(waiting)


def ingest_batch(lines: DataFrame, out: str, stream: str, batch_id: int, earlier: list[Batch]) -> Batch:
    """Load the new lines of one batch, and those that waited for a header in it; ``earlier`` are the batches before it."""
    spark, found = lines.sparkSession, _open_lines(lines, stream, earlier).persist()
    new_headers = found.where("line_no = 1").select("file_path", F.col("line").alias("header"))
    old_headers = (read_batches(spark, earlier, HEADER_SCHEMA, "headers")
                   .join(found.select("file_path").distinct(), "file_path", "left_semi"))
    headed_files = new_headers.unionByName(old_headers).select("file_path").distinct()
    fresh = found.join(headed_files, "file_path", "left_semi").persist()
    headed = fresh.unionByName(old_headers.select("file_path", F.lit(1).alias("line_no"), F.col("header").alias("line"),
                                                  F.lit(None).cast("timestamp").alias("landed_at")))
    tables, rejects, outcomes, cached = {}, [], [], [found, fresh]
    for kind in landed_csv.KINDS:
        parsed = landed_csv.parse_lines(headed, kind).persist()
        cached.append(parsed)
        tables[kind] = parsed.where(F.size("reasons") == 0).select(*(n for n, _ in TABLE_COLUMNS[kind]), *KEYS)
        rejects.append(landed_csv.rejects_of(parsed, kind))
        per_file = parsed.groupBy("file_path").agg(
            F.sum((F.size("reasons") == 0).cast("long")).alias("rows_loaded"),
            F.sum((F.size("reasons") > 0).cast("long")).alias("rows_rejected"))
        outcomes.append(fresh.where(landed_csv.kind_of(F.col("file_path")) == kind)
                        .groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
                        .join(per_file, "file_path", "left")
                        .select("file_path", F.lit(kind).alias("kind"), "landed_at",
                                F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                                F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected")))
    tables |= {"quarantine": reduce(DataFrame.unionByName, rejects), "files": reduce(DataFrame.unionByName, outcomes),
               "headers": new_headers, "waiting": found.join(headed_files, "file_path", "left_anti"),
               "lines": fresh.select(*KEYS)}
    folder = batch_dir(out, stream, batch_id)
    write_attempt(spark, folder, tables)
    for df in cached:
        df.unpersist()
    return Batch(stream, batch_id, committed_attempt(spark, folder))


def run_ingest(lines_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run the ingest stream until no new files remain; returns the per-file outcomes."""
    spark, stream = lines_stream.sparkSession, stream_name(checkpoint)
    done = complete_batches(spark, out)

    def handle(lines: DataFrame, batch_id: int) -> None:
        earlier = [b for b in done if b.stream != stream or b.number < batch_id]
        done[:] = [*earlier, ingest_batch(lines, out, stream, batch_id, earlier)]

    query = (lines_stream.dropDuplicates(KEYS).writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_all(spark, out, FILE_SCHEMA, "files").groupBy("file_path", "kind").agg(
        F.min("landed_at").alias("landed_at"), F.sum("rows_loaded").alias("rows_loaded"),
        F.sum("rows_rejected").alias("rows_rejected"))


def loaded_table(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """All rows of one table appended by the ingest so far."""
    return read_all(spark, out, table_schema(kind), kind)
