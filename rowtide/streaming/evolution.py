"""Variants of the main sync job that handle producer schema evolution."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from rowtide.caching import cached
from rowtide.functions.times import to_micros
from rowtide.location import Location
from rowtide.operators import envelopes, renames, schema_drift
from rowtide.operators.changes import FLAT_COLUMNS, enrich_changes
from rowtide.operators.replay import Replay
from rowtide.operators.schema_drift import (
    MAX_ADDED_COLUMNS,
    FieldMapping,
    ReplayWithOtherFields,
)
from rowtide.operators.timeline import Timeline, greatest
from rowtide.schemas import USER_COLUMNS
from rowtide.sinks.loader import Loader
from rowtide.streaming.job import Step
from rowtide.streaming.sync import RECORD_COLUMNS, TopicSync, with_event_time


class SchemaWideningSync(TopicSync):
    """Adds ``fields`` to a Parquet target as nullable string columns and reads both old and new envelopes.

    An update that omits one of these fields preserves the stored value, so older producers do not erase data.
    """

    def __init__(self, loader: Loader, checkpoint: Location, fields: Sequence[str]):
        if invalid := [
            name
            for name in fields
            if not re.fullmatch(r"[A-Za-z]\w*", name) or name.lower() in USER_COLUMNS
        ]:
            raise ValueError(f"{invalid[0]!r} cannot be the name of a new column")
        super().__init__(loader, checkpoint)
        self._fields = list(fields)
        loader.target.widen(
            StructType([StructField(name, StringType()) for name in fields])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        defect = envelopes.defect(allow_unknown_fields=True).alias("defect")
        patch = schema_drift.build_text_patch(self._fields).alias("patch")
        changes = self.enriched(envelopes.decode(stream))
        return with_event_time(
            changes.select(*RECORD_COLUMNS, *FLAT_COLUMNS, defect, patch)
        )


class SchemaEvolutionSync(TopicSync):
    """Handles schema changes automatically, without a restart.

    Before each micro-batch is applied, its envelope schemas are appended to the ``envelope_versions`` table. The job
    infers renamed, added and retyped fields from all schemas seen so far, and widens the Parquet target to match.
    Added fields that do not get their own column are stored in a map, so no values are lost.

    Records that use a field with an unresolved rename are buffered, along with later records for the same users. They
    are applied in order once the rename is resolved, when topic time advances by ``max_wait``, or on :meth:`flush`.
    """

    def __init__(
        self,
        loader: Loader,
        checkpoint: Location,
        max_wait: timedelta = timedelta(hours=1),
    ):
        super().__init__(loader, checkpoint)
        self.subject = "msg_key"
        self.versions = loader.report("envelope_versions")
        self._patience = max_wait
        self._all_versions = self.carried("all_versions")
        self._mapping = self.carried("field_mapping")
        self._waiting = self.carried("waiting")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(*RECORD_COLUMNS, "string(NULL) AS defect")

    def process_new(self, batch_df: DataFrame, size: int, step: Step) -> None:
        self.versions.append(step.load_id, schema_drift.envelope_versions(batch_df))
        versions = self.versions.read(step.load_id)
        versions = schema_drift.merge_envelope_versions(
            versions.union(self._all_versions.rows(step, like=versions))
        )
        saved_mapping = self._mapping.value(step)
        mapping = (
            FieldMapping(**saved_mapping)
            if saved_mapping
            else FieldMapping.for_table(self.loader.target.schema)
        )
        unresolved = _update_field_mapping(
            mapping, renames.find_new_fields(self._all_versions.settle(step, versions))
        )

        records = batch_df.union(self._waiting.rows(step, like=batch_df))
        if unresolved:
            with cached(self._mark_waiting(records, mapping, unresolved)) as flagged:
                self._waiting.keep(
                    step, flagged.where("waits").select(*batch_df.columns)
                )
                mapping.keeps_others |= not flagged.where(
                    "uses AND NOT waits"
                ).isEmpty()
                self._apply(
                    flagged.where("NOT waits").select(*batch_df.columns), mapping, step
                )
        else:
            self._waiting.keep(step, batch_df.limit(0))
            self._apply(records, mapping, step)

    def flush(self) -> None:
        """Apply the buffered records, treating unresolved fields as added fields."""
        if (
            (step := self.flush_step())
            and (buffered := self._waiting.stored_rows(step))
            and not buffered.isEmpty()
        ):
            self._apply(
                buffered,
                FieldMapping(**self._mapping.value(step) | {"keeps_others": True}),
                step,
            )
            self._waiting.keep(step, buffered.limit(0))

    def _mark_waiting(
        self, records: DataFrame, mapping: FieldMapping, unresolved: list[Row]
    ) -> DataFrame:
        """Flag records that use an unresolved field (``uses``) and those that must be buffered (``waits``)."""
        # An unresolved field may be the key, so apply the renames provisionally to identify users.
        provisional_renames = {
            section: dict(names) for section, names in mapping.renamed.items()
        }
        for field in unresolved:
            provisional_renames[field.place][field.name] = field.agreed
        size, now_us = records.selectExpr(
            "count(*)", "max(unix_micros(appended_at))"
        ).first()
        is_blocking = (
            f"uses AND unix_micros(appended_at) > {now_us - to_micros(self._patience)}"
        )
        keyed = replace(mapping, renamed=provisional_renames).uses(records, unresolved)
        timeline = Timeline.of(
            keyed, ["user_id"], self.order, drop_copies=True, size=size
        )
        flagged = timeline.look_back(blocked=greatest(is_blocking)).rows
        return flagged.withColumn("waits", F.expr(f"{is_blocking} OR blocked IS TRUE"))

    def _apply(self, records: DataFrame, mapping: FieldMapping, step: Step) -> None:
        self._mapping.keep(step, asdict(mapping))
        columns = [
            StructField(name, DataType.fromDDL(ddl_type))
            for name, ddl_type in mapping.column_types.items()
        ]
        self.loader.target.widen(StructType(columns))
        with cached(enrich_changes(mapping.read(records))) as changes:
            replay_cls = ReplayWithOtherFields if mapping.keeps_others else Replay
            self.loader.apply(self.load(changes, changes.count(), step), replay_cls)


def _update_field_mapping(mapping: FieldMapping, fields: DataFrame) -> list[Row]:
    """Update the mapping from the output of ``renames.find_new_fields`` and return the unresolved renames.

    The number of names collected is bounded by the table's limit on added columns. A rename candidate beyond that
    limit is treated as an added field, so records that depend on it are quarantined for the missing field.
    """
    with cached(fields):
        by_frequency = (F.desc("records"), "place", "name")
        ranked_candidates = fields.where("agreed IS NOT NULL").orderBy(
            F.desc("is_settled"), *by_frequency
        )
        rename_candidates = ranked_candidates.take(MAX_ADDED_COLUMNS)
        mapping.rename(field for field in rename_candidates if field.is_settled)
        candidate_names = [
            field.name for field in rename_candidates if field.place == "image"
        ]
        added = fields.where(
            (F.col("place") == "image") & ~F.col("name").isin(candidate_names)
        )
        has_column = F.col("name").isin(list(mapping.added))
        is_valid_name = F.col("name").rlike(schema_drift.SIMPLE_NAME_PATTERN)
        mapping.add(
            added.orderBy(~has_column, ~is_valid_name, *by_frequency).take(
                MAX_ADDED_COLUMNS + 1
            )
        )
    return [field for field in rename_candidates if not field.is_settled]
