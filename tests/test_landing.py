"""Landed files and replayed streams: every line is loaded once, rejected or blank. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from supportlake import storage
from supportlake.sources import landed_csv
from supportlake.streaming import ingest

HEADER = "customer_id,full_name,email,phone,loyalty_tier,city,signup_date,total_orders,lifetime_value_inr"
ROW = "CUST-{0},N {0},n{0}@x.example,,Gold,Pune,2025-01-02,1,10.00"
PATH = "/landing/customers/2026/a.csv"


def lines(spark, rows):
    return spark.createDataFrame([(PATH, n, t) for n, t in rows], "file_path string, line_no int, line string").withColumn(
        "landed_at", F.lit("2026-01-01").cast("timestamp")).coalesce(1)


def test_files_in_subfolders_and_one_trailing_cr(spark):
    accepted, rejected = landed_csv.load_csv(lines(spark, [(1, HEADER + "\r"), (2, ROW.format(1) + "\r"), (3, "x\r\r")]), "customers")
    assert accepted.select("customer_id").first()[0] == "CUST-1"
    assert rejected.select("raw").first()[0] == "x\r"


def test_a_file_in_two_parts_and_a_new_checkpoint_lose_nothing(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    stream = lambda: ingest.line_table_stream(spark, source)
    lines(spark, [(1, HEADER), (2, ROW.format(1))]).write.mode("append").parquet(source)
    ingest.run_ingest(stream(), out, f"{scratch}/one")
    lines(spark, [(3, ROW.format(2)), (4, "bad")]).write.mode("append").parquet(source)
    files = ingest.run_ingest(stream(), out, f"{scratch}/one").collect()
    assert [(r.rows_loaded, r.rows_rejected) for r in files] == [(2, 1)]
    lines(spark, [(5, ROW.format(3))]).write.mode("append").parquet(source)
    files = ingest.run_ingest(stream(), out, f"{scratch}/two").collect()
    assert [(r.rows_loaded, r.rows_rejected) for r in files] == [(3, 1)]
    ids = [r[0] for r in ingest.loaded_table(spark, out, "customers").select("customer_id").collect()]
    assert sorted(ids) == ["CUST-1", "CUST-2", "CUST-3"]


def test_a_batch_that_stopped_before_its_commit_loads_nothing(spark, scratch, monkeypatch):
    rows = [("/landing/customers/c.csv", 1, "customer_id,email", None), ("/landing/customers/c.csv", 2, "C1,a@x.in", None)]
    spark.createDataFrame(rows, ingest.LINE_SCHEMA).write.parquet(f"{scratch}/lines")
    with monkeypatch.context() as patch:
        patch.setattr(storage, "write_marker", None)             # stops after every table is written
        with pytest.raises(Exception):
            ingest.run_ingest(ingest.line_table_stream(spark, f"{scratch}/lines"), f"{scratch}/out", f"{scratch}/one")
    assert ingest.loaded_table(spark, f"{scratch}/out", "customers").isEmpty()
    ingest.run_ingest(ingest.line_table_stream(spark, f"{scratch}/lines"), f"{scratch}/out", f"{scratch}/two")
    assert [r.customer_id for r in ingest.loaded_table(spark, f"{scratch}/out", "customers").collect()] == ["C1"]
