import os
import tempfile
from decimal import Decimal

import pytest

from tests.rows import line, lines_df
from tillroll.operators import cleaning
from tillroll.plans import runs


def test_report_tables_are_made_once(spark, data_root, monkeypatch):
    made, write = [], runs.write_verified
    monkeypatch.setattr(runs, "write_verified", lambda df, path: made.append(df.inputFiles()) or write(df, path))
    runs.management_report_run(spark, os.path.join(data_root, "sf0.001"))
    assert len(made) == 8 and all("/report-tables/" in f for files in made for f in files)


def test_clean_run_writes_21_verified_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    got = {r["output"]: r["rows"] for r in runs.retail_clean_run(spark, d).collect()}
    assert len(got) == 21
    assert got["b2c_sales"] + got["b2b_sales"] == runs.cleaning.clean_sales(
        runs.read_raw(spark, d, "pos_line")
    ).count()
    seg = {r["output"]: r["rows"] for r in runs.rfm_segment_run(spark, d).collect()}
    assert seg["segment"] == got["rfm"]
    charts = {r["output"]: r["rows"] for r in runs.chart_data_run(spark, d).collect()}
    assert len(charts) == 16 and charts["rfm_points"] == got["rfm"]


def test_segments_follow_changed_exports(spark, data_root):
    folder = tempfile.mkdtemp(prefix="tillroll-changed-")
    for name in runs.RAW_SCHEMAS:
        raw = runs.read_raw(spark, os.path.join(data_root, "sf0.001"), name)
        raw.write.parquet(f"{folder}/{name}.parquet")
    before = runs._clean_run(spark, folder)
    assert runs._clean_run(spark, folder) == before
    # One more buyer, made up for the test, arrives with a new file of the same table.
    lines_df(spark, [line(customer=999_999)]).write.mode("append").parquet(f"{folder}/pos_line.parquet")
    found = {r["output"]: r["rows"] for r in runs.rfm_segment_run(spark, folder).collect()}
    assert runs._clean_run(spark, folder) != before
    assert found["segment"] == spark.read.parquet(f"{before}/rfm").count() + 1


def test_runs_whose_tables_were_removed_are_made_again(spark, data_root):
    folder = tempfile.mkdtemp(prefix="tillroll-removed-")
    for name in runs.RAW_SCHEMAS:
        runs.read_raw(spark, os.path.join(data_root, "sf0.001"), name).write.parquet(f"{folder}/{name}.parquet")
    gone = runs.newest_tables(spark, folder)
    for path in (run_dir.removeprefix("file:") for run_dir in gone):
        os.rename(path, path + "-elsewhere")
    clean_dir, segment_dir = runs.newest_tables(spark, folder)
    assert clean_dir != gone[0] and segment_dir != gone[1]


def test_validation_counts_add_up(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = runs.raw_sales_validation(spark, d).collect()
    total = sum(r["lines"] for r in rows)
    assert total == runs.read_raw(spark, d, "pos_line").count()
    ok = sum(r["lines"] for r in rows if r["reason"] == "ok")
    assert ok == cleaning.clean_sales(runs.read_raw(spark, d, "pos_line")).count()


def test_export_ingest_partitions_by_channel_and_sale_year(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = runs.sales_export_ingest(spark, d).collect()
    assert sum(r["lines"] for r in rows) == cleaning.clean_sales(runs.read_raw(spark, d, "pos_line")).count()
    assert {r["year"] for r in rows} <= {2020, 2021, 2022}


def test_schema_check_rejects_wrong_type(spark):
    from pyspark.sql import types as T

    from tillroll.sources.raw import LINE_SCHEMA, check_schema

    wrong = spark.createDataFrame([], T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "quantity_sold" else f.dataType) for f in LINE_SCHEMA.fields]))
    with pytest.raises(ValueError, match="quantity_sold"):
        check_schema(wrong, LINE_SCHEMA)


def test_same_rows_is_multiset_equality(spark):
    from tillroll.sources.tables import same_rows

    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k int, v string")
    c = spark.createDataFrame([(2, None), (1, "x"), (1, "x")], "k int, v string")
    assert not same_rows(a, b)
    assert same_rows(a, c)
    assert not same_rows(a, a.limit(2))
