"""Audit an arrival-order replay for missing, duplicate and invalid changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.rules import VIOLATIONS
from rowtide.operators.replay import (
    MODIFIES_TABLE_CONDITION,
    WRITES_ROW_CONDITION,
    Replay,
)
from rowtide.operators.timeline import greatest, least, nearest_non_null


def find_constraint_violations(replay: Replay) -> DataFrame:
    """Return writes rejected by the table's not-null and length constraints."""
    return (
        replay.outcomes()
        .where(f"reason IN {VIOLATIONS}")
        .select("seq", "user_id", "op", "violation")
    )


def duplicate_creates(replay: Replay) -> DataFrame:
    """Return valid creates for users that already exist.

    ``created_by_seq`` identifies the change that inserted the existing row, or is null if the row predates the replay.
    """
    return (
        replay.steps.where("op = 'c' AND NOT stored")
        .look_back(created_by_seq=greatest("if(outcome = 'inserted', seq, NULL)"))
        .where("reason = 'duplicate_create' AND violation IS NULL")
        .rows
    )


def ignored_changes(replay: Replay) -> DataFrame:
    """Return updates and deletes that matched no row, with the ``seq`` of the previous delete and next insert."""
    return (
        replay.steps.where("outcome IN ('ignored', 'inserted', 'deleted')")
        .look_both_ways(
            back={"deleted_by_seq": greatest("if(outcome = 'deleted', seq, NULL)")},
            ahead={"next_insert_seq": least("if(outcome = 'inserted', seq, NULL)")},
        )
        .where("outcome = 'ignored'")
        .rows.select("seq", "user_id", "op", "deleted_by_seq", "next_insert_seq")
    )


def before_image_conflicts(replay: Replay) -> DataFrame:
    """Return updates and deletes whose ``claimed_name`` differs from the stored name.

    The replay must retain the ``claimed_name`` column.
    """
    return (
        replay.steps.look_back(
            stored_name=nearest_non_null(f"if({WRITES_ROW_CONDITION}, name, NULL)")
        )
        .where(
            f"{MODIFIES_TABLE_CONDITION} AND op <> 'c' AND claimed_name <> stored_name"
        )
        .rows.select("seq", "user_id", "op", "claimed_name", "stored_name")
    )


def find_name_mismatches(
    arrival_replay: Replay, event_time_replay: Replay
) -> DataFrame:
    """Return users whose final name differs between two replays of the same log. A null name means no row exists."""

    def get_final_names(replay: Replay, alias: str) -> DataFrame:
        final_name = F.expr(
            f"max_by(if(outcome = 'deleted', NULL, name), {replay.steps.position})"
        )
        return replay.per_user(final_name.alias(alias))

    return (
        get_final_names(arrival_replay, "arrival_name")
        .join(get_final_names(event_time_replay, "event_time_name"), "user_id", "full")
        .where("NOT arrival_name <=> event_time_name")
    )
