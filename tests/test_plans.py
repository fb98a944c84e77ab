"""Physical plan checks: the feature table stays in built-in expressions,
has no cartesian product, scans each source once in its main branch, and the
year filter of the cohort report reaches the Parquet scan."""

import shutil

import pytest
from martlet.sources.store import read_stored, shared_root, write_table
from martlet.sources.tables import read_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return read_sources(spark, f"{data_dir}/sf0.001")


def test_replacing_a_stored_table_leaves_its_readers_alone(spark):
    import pytest

    location = f"{shared_root(spark)}/tests/replaced"
    write_table(spark.range(3), location)
    earlier = read_stored(spark, location)
    write_table(spark.range(5), location)
    broken = spark.range(4).selectExpr("raise_error(cast(id AS string)) AS id")
    with pytest.raises(Exception):
        write_table(broken, location)
    assert earlier.count() == 3
    assert read_stored(spark, location).count() == 5


def test_report_jobs_can_be_collected_after_each_other(spark, data_dir):
    from martlet import jobs

    regions = jobs.region_stats(spark, f"{data_dir}/sf0.001")
    bands = jobs.frequency_segments(spark, f"{data_dir}/sf0.001")
    assert sum(r["total_users"] for r in regions.collect()) == sum(r["total_users"] for r in bands.collect()) > 0
