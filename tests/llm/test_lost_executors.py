"""Fault-tolerance tests for multi-pass operators, simulating the loss of all shuffle files after every write."""

from pyspark.sql import DataFrameWriter

from rowtide.llm import jobs, statements
from tests.compare import assert_matches_sql


def test_near_duplicate_detection_tolerates_shuffle_file_loss(
    spark, data_root, monkeypatch
):
    original_write = DataFrameWriter.parquet
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def write_and_drop_shuffle_outputs(*args, **kwargs):
        original_write(*args, **kwargs)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_drop_shuffle_outputs)
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        jobs.near_copies(spark, data_dir), statements.NEAR_DUPLICATES_SQL, data_dir
    )
