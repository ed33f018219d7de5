"""Partitioned topics of keyed records, backed by Kafka or by a directory that emulates it.

Both return records with the columns of ``schemas.CHANGE_TOPIC_SCHEMA`` plus ``origin``, which identifies the source
of each record. An interrupted publisher uses it to determine what it has already sent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.times import instant
from rowtide.location import Location
from rowtide.operators.topic import assign_offsets
from rowtide.schemas import CHANGE_TOPIC_SCHEMA
from rowtide.session import HOT_KEY_ROWS
from rowtide.sinks.tables import AppendOnlyTable


class Topic(Protocol):
    def partition_count(self) -> int: ...

    def send(self, messages: DataFrame, order_by: Sequence[str]) -> None:
        """Append rows with ``partition_id``, ``msg_key``, ``msg_value`` and ``origin``, sorted by ``order_by``."""

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def read_stream(self) -> DataFrame:
        """Stream records from the earliest offset."""

    def manifest_folder(self, reports_dir: Location) -> Location:
        """Return the publisher's manifest directory: with the topic if possible, otherwise under ``reports_dir``."""


class FolderTopic:
    """A topic stored as Parquet files, with one directory per send and partition. Each send is atomic."""

    def __init__(self, location: Location):
        self.location = location
        self._log = AppendOnlyTable(location, partition_by=["partition_id"])
        self._settings = location / "_topic.json"

    def create_if_missing(self, num_partitions: int) -> FolderTopic:
        self._log.create_if_missing(
            StructType.fromDDL(f"{CHANGE_TOPIC_SCHEMA}, origin string")
        )
        if not self._settings.exists():
            self._settings.publish_json(
                {"name": self.location.name, "partitions": num_partitions}
            )
        return self

    def partition_count(self) -> int:
        return self._settings.read_json()["partitions"]

    def send(self, messages: DataFrame, order_by: Sequence[str]) -> None:
        df = assign_offsets(messages, order_by).withColumns(
            {
                "topic": F.lit(self._settings.read_json()["name"]),
                "appended_at": F.expr(instant(datetime.now(UTC))),
            }
        )
        num_sends = len(self._log.loads())
        if end_offsets := ", ".join(
            f"{partition}L, {end}L"
            for partition, end in self._end_offsets(num_sends).items()
        ):
            df = df.withColumn(
                "log_offset",
                F.expr(f"log_offset + coalesce(map({end_offsets})[partition_id], 0)"),
            )
        self._log.append(f"{num_sends:010d}", df.select(*self._log.schema.names))
        self._end_offsets(num_sends + 1)

    def manifest_folder(self, reports_dir: Location) -> Location:
        return self.location / "_manifest"

    def _end_offsets(self, num_sends: int) -> dict[int, int]:
        """Return each partition's end offset after ``num_sends`` sends. Computed once, scanning only the last send."""
        if not num_sends:
            return {}
        if not (
            offsets_file := self.location / "_end_offsets" / f"{num_sends:010d}.json"
        ).exists():
            latest = (
                self._log.read(f"{num_sends - 1:010d}")
                .groupBy("partition_id")
                .agg(F.expr("max(log_offset) + 1"))
            )
            offsets_file.publish_json(
                sorted(
                    (self._end_offsets(num_sends - 1) | dict(latest.collect())).items()
                )
            )
        return dict(offsets_file.read_json())

    def read(self) -> DataFrame:
        return self._log.read()

    def read_stream(self) -> DataFrame:
        # With no per-trigger file limit, each micro-batch reads whole sends, which preserves per-partition order.
        schema = self._log.schema
        reader = self.location.spark.readStream.schema(
            StructType([*schema]).add("load", "string")
        )
        return reader.parquet(self.location.path).select(*schema.names)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``client`` holds extra client settings, such as security."""

    spark: SparkSession
    servers: str
    name: str
    group: str = "rowtide"
    records_per_batch: int | None = None
    client: Mapping[str, str] = field(default_factory=dict)

    def partition_count(self) -> int:
        jvm = self.spark._jvm
        admin = jvm.org.apache.kafka.clients.admin.AdminClient.create(
            self._client_settings()
        )
        try:
            return (
                admin.describeTopics([self.name])
                .allTopicNames()
                .get()
                .get(self.name)
                .partitions()
                .size()
            )
        finally:
            admin.close()

    def send(self, messages: DataFrame, order_by: Sequence[str]) -> None:
        to_kafka(messages, order_by, self.partition_count()).write.format(
            "kafka"
        ).options(**self.write_options()).save()

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def read_stream(self) -> DataFrame:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.records_per_batch)}
            if self.records_per_batch
            else {}
        )
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(), **rate_limit)
            .load()
        )

    def manifest_folder(self, reports_dir: Location) -> Location:
        return reports_dir / "manifests" / quote(f"{self.name}@{self.servers}", safe="")

    def read_options(self) -> dict[str, str]:
        return self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            groupIdPrefix=self.group,
            includeHeaders="true",
            # Records carry their offsets, so a hot partition can be read and decoded by many tasks.
            maxRecordsPerPartition=str(HOT_KEY_ROWS.of(self.spark)),
        )

    def write_options(self) -> dict[str, str]:
        return self._options(
            **{
                "topic": self.name,
                "kafka.acks": "all",
                "kafka.enable.idempotence": "true",
            }
        )

    def _client_settings(self) -> dict[str, str]:
        return {**self.client, "bootstrap.servers": self.servers}

    def _options(self, **options: str) -> dict[str, str]:
        return {
            f"kafka.{name}": value for name, value in self._client_settings().items()
        } | options


def to_kafka(
    messages: DataFrame, order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Format rows for Spark's Kafka sink. Brokers assign offsets on arrival, so one task writes each partition."""
    return (
        messages.repartitionById(num_partitions, F.expr("int(partition_id)"))
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "msg_key AS key",
            "msg_value AS value",
            "int(partition_id) AS partition",
            "array(struct('origin' AS key, binary(origin) AS value)) AS headers",
        )
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    return records.selectExpr(
        "offset AS log_offset",
        "bigint(partition) AS partition_id",
        "topic",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        "timestamp AS appended_at",
        "string(get(filter(headers, header -> header.key = 'origin'), 0).value) AS origin",
    )
