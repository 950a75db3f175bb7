"""Every job on empty raw tables: no failure, and empty results where nothing is defined."""

import tempfile

import pytest

from tillroll.plans import  jobs, runs
from tillroll.sources.raw import RAW_SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-empty-")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_whole_table_statistics_on_empty_input(spark, empty_dir):
    assert jobs.store_centroid(spark, empty_dir).collect()[0]["latitude"] is None
    assert jobs.duplicate_row_count(spark, empty_dir).first()["duplicated_rows"] == 0
    nulls = {r["column"]: r["nulls"] for r in jobs.null_counts(spark, empty_dir).collect()}
    assert len(nulls) == 12 and set(nulls.values()) == {0}
    described = jobs.describe_columns(spark, empty_dir).collect()
    assert len(described) == 6 and all(r["count"] == 0 and r["mean"] is None for r in described)
    assert jobs.distinct_counts(spark, empty_dir).count() == 0
    orphans = jobs.orphan_key_counts(spark, empty_dir).collect()
    assert len(orphans) == 6 and all(r["refs"] == 0 and r["orphans"] == 0 for r in orphans)
    outputs = {r["output"]: r["rows"] for r in runs.retail_clean_run(spark, empty_dir).collect()}
    assert len(outputs) == 21 and set(outputs.values()) == {0}
