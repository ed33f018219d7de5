"""DataFrame helpers shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.location import create_scratch_location
from rowtide.operators.skew import broadcast_if_small, repartition_if_few_files

_HASH_SAMPLE_RANGE = 1 << 52
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def as_text(column: Column | str) -> Column:
    """Cast a column to string. Accepts a ``Column`` or a column name."""
    return (F.col(column) if isinstance(column, str) else column).cast("string")


def prepare_text_batches(df: DataFrame) -> DataFrame:
    """Prepare long texts for a Python UDF: use all cores, and cap Arrow batches at 8 MB unless already configured.

    Each batch is copied several times off-heap, so Spark's default size costs hundreds of megabytes per task.
    The config is read at execution time, so it is left set on the session.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    return repartition_if_few_files(df)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a table under ``spark.checkpoint.dir``, which outlives any executor.

    A join with a stored aggregate is also one whose hot keys Spark can split, unlike a join with the aggregate itself.
    """
    location = create_scratch_location(df.sparkSession) / "rows"
    df.write.parquet(location.path)
    return location.read(df.schema)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a fixed-width lookup table for a broadcast join, or a shuffle join if it has too many rows."""
    df = materialize(df)
    return broadcast_if_small(df, df.count())


def balanced_sample(
    df: DataFrame, max_rows: int, max_labels: int, seed: int
) -> DataFrame:
    """Sample about ``max_rows`` distinct (``text``, ``label``) rows, stratified evenly over the most frequent labels.

    Selection depends only on a text's label and its hash, which is scaled and added as ``draw``. The sample is
    therefore independent of partitioning, and duplicated texts are no more likely to be selected.
    """
    label_counts = (
        df.groupBy("label").count().orderBy(F.desc("count"), "label").take(max_labels)
    )
    if not label_counts:
        return df.withColumn("draw", F.lit(0.0))
    fractions = F.map_from_arrays(
        F.lit([label for label, _ in label_counts]),
        F.lit(
            [
                min(1.0, max_rows / len(label_counts) / count)
                for _, count in label_counts
            ]
        ),
    )
    draw = (
        F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(_HASH_SAMPLE_RANGE))
        / _HASH_SAMPLE_RANGE
        / F.try_element_at(fractions, "label")
    )
    return df.withColumn("draw", draw).where("draw < 1").distinct()
