"""Progress and commit log lines that writers emit per batch. Monitoring matches them exactly, including whitespace."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LogLine:
    """A log line template. The ``status`` field is a string; all other fields are integers."""

    template: str

    def format(self, **values: object) -> str:
        return self.template.format(**values)

    def values(self, line_col: str) -> Column:
        """Extract the field values from ``line_col`` as an array, or null if the line does not match the template."""
        groups = {
            name: "(SUCCESS|FAILED)" if name == "status" else "([0-9]{1,9})"
            for name in self._names
        }
        pattern = rf"^{self.format(**groups)}\z"
        captured = F.regexp_replace(
            line_col, pattern, " ".join(f"${group + 1}" for group in range(len(groups)))
        )
        return F.when(F.col(line_col).rlike(pattern), F.split(captured, " "))

    def typed(self, values_col: str) -> Column:
        """Convert an array column from :meth:`values` to a typed struct with the template's fields."""
        return F.struct(
            *(
                F.get(values_col, index)
                .cast("string" if name == "status" else "bigint")
                .alias(name)
                for index, name in enumerate(self._names)
            )
        )

    @property
    def _names(self) -> list[str]:
        return re.findall(r"\{(\w+)\}", self.template)


PROGRESS_LINE = LogLine(
    "runCount = {run_no} - Record processed user = {records} - durationMs = {apply_ms}"
)
COMMIT_LINE = LogLine(
    "runCount = {run_no} - DB COMMIT {status} - records = {records} - totalDurationMs ={total_ms}"
    " - commitDurationMs ={commit_ms} - sqlRetries = {sql_retries} - commitRetries = {commit_retries}"
)
