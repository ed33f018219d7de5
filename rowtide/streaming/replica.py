"""A last-write-wins replica of the user table that is independent of delivery order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.caching import cached
from rowtide.functions.rules import IS_KNOWN_OP
from rowtide.location import Location
from rowtide.operators.changes import filter_keyed_changes
from rowtide.operators.replay import TOMBSTONE_COLUMN
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.streaming.job import Step, StreamingJob

_SCHEMA = "user_id string, version_ms bigint, seq bigint, deleted boolean, name string"


class LastWriteWinsReplica(StreamingJob):
    """Keeps the latest change for each user by event time, breaking ties by latest arrival.

    Every change is an upsert, so a missing create is harmless. Deletes leave a tombstone, so an older change that
    arrives late cannot restore the user. The replica is initialized from the user table ``start``, if provided.
    """

    def __init__(
        self, replica: Location, checkpoint: Location, start: DataFrame | None = None
    ):
        super().__init__(checkpoint)
        self.replica = KeyedTable(replica, schema=_SCHEMA)
        if start is not None:
            # Initial rows have no seq, so any change with the same event time takes precedence.
            start = start.selectExpr(
                "*",
                "unix_millis(last_modified_timestamp) AS version_ms",
                "false AS deleted",
            )
        self.replica.create_if_missing(start)

    def prepare(self, stream: DataFrame) -> DataFrame:
        name_expr = (
            "if(op = 'd', NULL, coalesce(after_image, before_image).name) AS name"
        )
        version_expr = f"struct(coalesce(event_ms, 0) AS version_ms, seq, op = 'd' AS deleted, {name_expr}) AS version"
        return (
            filter_keyed_changes(stream)
            .where(IS_KNOWN_OP)
            .selectExpr("user_id", version_expr)
        )

    def process(self, batch_df: DataFrame, step: Step) -> None:
        if self.replica.has_load(step.load_id):
            return
        with (
            cached(
                batch_df.groupBy("user_id").agg(F.max("version").alias("new"))
            ) as latest,
            self.replica.transaction(step.load_id) as transaction,
        ):
            existing = transaction.rows_for(latest.select("user_id"), latest.count())
            upserts = latest.join(existing, "user_id", "left").where(
                "new > struct(version_ms, seq, deleted, name)"
            )
            transaction.stage(
                upserts.selectExpr("user_id", "new.*", f"false AS {TOMBSTONE_COLUMN}")
            )
            transaction.commit()
