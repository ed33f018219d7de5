"""Commit attempt logging: writes a log line and a metrics row for every attempt, successful or not."""

from __future__ import annotations

import logging
import time
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from rowtide.functions.log_lines import COMMIT_LINE, PROGRESS_LINE
from rowtide.location import Location
from rowtide.schemas import SINK_METRICS_SCHEMA

logger = logging.getLogger(__name__)


@dataclass
class AttemptMetrics:
    """Metrics for one load attempt, including retries. The duration is ``None`` for any phase not reached."""

    load_id: str
    run_no: int
    records: int
    status: str = "FAILED"
    apply_ms: int | None = None
    commit_ms: int | None = None
    total_ms: int = 0
    sql_retries: int = 0
    commit_retries: int = 0
    outcomes: dict[str, int] = field(default_factory=dict)
    error: str | None = None
    attempt_id: int = field(default_factory=time.time_ns)


class AttemptLog:
    """A JSON table of commit attempts that extends the sink metrics schema, so sink health reports can run on it.

    The writer name is the Spark application name. Rows are written without a Spark job, so failures can be
    recorded even while Spark jobs are failing.
    """

    SCHEMA = f"{SINK_METRICS_SCHEMA}, load_id string, outcomes map<string, bigint>, error string, day date"

    def __init__(self, location: Location):
        self.location = location
        self.writer = location.spark.sparkContext.appName

    def record(self, attempt: AttemptMetrics) -> None:
        metrics = asdict(attempt)
        if attempt.apply_ms is not None:
            logger.info(PROGRESS_LINE.format(**metrics))
        level = logging.INFO if attempt.status == "SUCCESS" else logging.ERROR
        logger.log(
            level,
            COMMIT_LINE.format(**{**metrics, "commit_ms": attempt.commit_ms or 0}),
        )

        now = datetime.now(UTC)
        row = {"writer": self.writer, "logged_at": now.isoformat(), **metrics}
        (
            self.location / f"day={now.date()}" / f"{attempt.attempt_id}.json"
        ).publish_json(row)

    def read(self) -> DataFrame:
        return self.location.spark.read.schema(self.SCHEMA).json(
            self.location.make_folder().path
        )
