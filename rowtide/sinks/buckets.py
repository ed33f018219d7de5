"""Parquet directories that use Spark bucketing, so they can be joined on the bucket key without being shuffled.

Spark reads bucketing metadata only from the catalog, so each directory is temporarily registered as an external table.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.location import Location
from rowtide.session import BUCKET_ROWS

_BUCKET_COUNT_FILE = "_buckets.json"
_MAX_BUCKETS = 100_000


def publish(
    df: DataFrame, size: int, key_columns: Sequence[str], location: Location
) -> None:
    """Atomically write about ``size`` rows as one sorted file per bucket. Skip bucketing if they fit in one bucket."""
    num_buckets = min(math.ceil(size / BUCKET_ROWS.of(location.spark)), _MAX_BUCKETS)
    if num_buckets <= 1:
        location.publish(df)
        return
    with location.parent.draft() as staging_dir:
        with _temp_table_name(df.sparkSession) as table_name:
            writer = (
                df.repartition(num_buckets, *key_columns)
                .write.bucketBy(num_buckets, *key_columns)
                .sortBy(*key_columns)
            )
            writer.saveAsTable(table_name, "parquet", path=staging_dir.full_path)
        (staging_dir / _BUCKET_COUNT_FILE).publish_json(num_buckets)
        staging_dir.move_to(location)


def read_matching(location: Location, schema: StructType, keys: DataFrame) -> DataFrame:
    """Read the rows that match ``keys``, using a semi join that scales to any number of keys."""
    key_columns = keys.columns
    if not (location / _BUCKET_COUNT_FILE).exists():
        return (
            location.read(schema)
            .join(keys.distinct(), key_columns, "left_semi")
            .select(*schema.names)
        )
    num_buckets = (location / _BUCKET_COUNT_FILE).read_json()
    escaped_path = location.full_path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(location.spark) as table_name:
        bucket_spec = f"CLUSTERED BY ({', '.join(key_columns)}) SORTED BY ({', '.join(key_columns)}) INTO {num_buckets} BUCKETS"
        location.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
        )
        df = location.spark.table(table_name)
    return df.join(
        keys.distinct().repartition(num_buckets, *key_columns), key_columns, "left_semi"
    ).select(*schema.names)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files intact."""
    table_name = f"rowtide_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
