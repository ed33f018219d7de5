"""End-to-end jobs that run on a directory of tables.

Each job takes ``(spark, data_dir)`` and returns its main result. Jobs that write output also take ``out_dir``.
Where a result can be expressed in SQL, the tests check the job against the reference query in ``sql/<job>.sql``.
"""

from rowtide.plans import (
    applying,
    auditing,
    enriching,
    estimating,
    history,
    identity,
    messages,
    ordering,
    publishing,
    sink_health,
    source_dump,
    streams,
)
from rowtide.plans.workspace import JOBS

__all__ = [
    "JOBS",
    "applying",
    "auditing",
    "enriching",
    "estimating",
    "history",
    "identity",
    "messages",
    "ordering",
    "publishing",
    "sink_health",
    "source_dump",
    "streams",
]
