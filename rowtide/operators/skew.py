"""Hot key detection and skew-resistant joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.location import create_scratch_location
from rowtide.session import BROADCAST_ROWS, HOT_KEY_PERCENT, HOT_KEY_ROWS

# Slices are hash-partitioned, so they must be small enough for several to land in the same task.
_MIN_SLICES = 4
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the boundaries that split each into slices.

    ``cuts`` has the key columns and ``_cuts``, a sorted array of boundaries. There are only a few boundaries per
    shuffle task regardless of data size, so they are safe to broadcast.
    """

    cuts: DataFrame
    most_cuts: int
    heavy_copies: bool


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int | None = None
) -> HotKeys | None:
    """Detect hot keys from a sample of bounded size. Return ``None`` if there are none.

    Sampling affects only partitioning, never results. Pass the row count as ``size`` to avoid a count action.
    """
    spark = df.sparkSession
    size = df.count() if size is None else size
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    hot_threshold = max(
        HOT_KEY_ROWS.of(spark), size / num_tasks * HOT_KEY_PERCENT.of(spark) / 100
    )
    if size <= hot_threshold:
        return None

    rows_per_slice = math.ceil(hot_threshold / _MIN_SLICES)
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    boundaries_df = (
        df.select(*keys, F.struct(*order_by).alias("_position"))
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_position"))
        )
        .where(f"_rank % {samples_per_slice} = 0")
        .groupBy(*keys)
        .agg(
            F.expr("sort_array(collect_list(_position)) AS _cuts"),
            F.expr("size(collect_set(_position)) AS _unique"),
        )
        .withColumn("_count", F.size("_cuts"))
        .where(f"_count >= {_MIN_SLICES}")
    )
    boundaries_arrow = boundaries_df.toArrow()
    if boundaries_arrow.num_rows == 0:
        return None
    boundary_counts = boundaries_arrow["_count"].to_pylist()
    return HotKeys(
        cuts=spark.createDataFrame(boundaries_arrow, boundaries_df.schema).select(
            *keys, "_cuts"
        ),
        most_cuts=max(boundary_counts),
        heavy_copies=boundary_counts != boundaries_arrow["_unique"].to_pylist(),
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-hot rows and materialized hot-key rows. The latter is ``None`` if no key is hot."""
    hot_keys = find_hot_keys(df, keys, order_by)
    if hot_keys is None:
        return df, None
    flagged = broadcast_left_join(
        df, hot_keys.cuts.selectExpr(*keys, "true AS _hot"), keys
    )
    scratch = create_scratch_location(df.sparkSession) / "hot_rows"
    scratch.publish(flagged.where("_hot").drop("_hot"))
    return flagged.where("_hot IS NULL").drop("_hot"), scratch.read(df.schema)


def broadcast_left_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe broadcast left join. The size of ``small_df`` must not grow with the data."""
    aliases = {key: f"_same_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(
        F.broadcast(small_df.withColumnsRenamed(aliases)), condition, "left"
    ).drop(*aliases.values())


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if the row count bound ``max_rows`` is within the threshold. Assumes fixed-width rows."""
    return F.broadcast(df) if max_rows <= BROADCAST_ROWS.of(df.sparkSession) else df


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key_columns: Sequence[str], max_keys: int
) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on a hash of ``key_columns``. Hash collisions cause rare false positives.

    Hashes are fixed-width, so ``max_keys`` bounds the size of the broadcast that avoids shuffling ``df``.
    """
    key_hashes = broadcast_if_small(
        keys.select(F.xxhash64(*key_columns).alias("_wanted")).distinct(), max_keys
    )
    return df.join(
        key_hashes, F.xxhash64(*key_columns) == F.col("_wanted"), "left_semi"
    )


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition only if there are fewer input files than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: Sequence[str],
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, salting hot keys to distribute them across tasks.

    The ``salt_by`` columns must vary within a key. ``how`` must be an inner or left join.
    """
    hot_keys = find_hot_keys(df, [join_key], salt_by, size)
    if hot_keys is None:
        return df.join(lookup, join_key, how)
    salt_counts = hot_keys.cuts.selectExpr(join_key, "size(_cuts) + 1 AS _ways")
    salted = broadcast_left_join(df, salt_counts, [join_key]).withColumn(
        "_salt", F.expr(f"pmod(hash({', '.join(salt_by)}), coalesce(_ways, 1))")
    )
    replicated_lookup = broadcast_left_join(lookup, salt_counts, [join_key]).withColumn(
        "_salt", F.expr("explode(sequence(0, coalesce(_ways, 1) - 1))")
    )
    return (
        salted.drop("_ways")
        .join(replicated_lookup.drop("_ways"), [join_key, "_salt"], how)
        .drop("_salt")
    )
