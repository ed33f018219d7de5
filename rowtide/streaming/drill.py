"""Fault injection: fail a sync job just before or just after a commit to verify that a deployment recovers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from rowtide.sinks.target import Target, Transaction
from rowtide.streaming.sync import ChangeSync

FailurePoint = Literal["before commit", "after commit"]


class PlannedStop(Exception):
    """Raised to deliberately terminate a streaming query."""


def run_until_injected_failure(
    job: ChangeSync, stream: DataFrame, failure_point: FailurePoint
) -> None:
    """Run the job and fail its next micro-batch at ``failure_point``, before Spark checkpoints its progress."""
    original_target = job.loader.target
    job.loader.target = _FaultInjectingTarget(original_target, failure_point)
    try:
        job.catch_up(stream)
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    finally:
        job.loader.target = original_target


@dataclass(frozen=True)
class _FaultInjectingTarget:
    target: Target
    moment: FailurePoint

    def __getattr__(self, name: str):
        return getattr(self.target, name)

    @contextmanager
    def transaction(self, load_id: str) -> Iterator[Transaction]:
        with self.target.transaction(load_id) as transaction:
            yield _FaultInjectingTransaction(transaction, self.moment)


@dataclass(frozen=True)
class _FaultInjectingTransaction:
    transaction: Transaction
    moment: FailurePoint

    def __getattr__(self, name: str):
        return getattr(self.transaction, name)

    def commit(self) -> None:
        if self.moment == "after commit":
            self.transaction.commit()
        raise PlannedStop(self.moment)
