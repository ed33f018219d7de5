"""Small synthetic input tables in which nearly every row, valid or malformed, is an edge case.

User IDs are low-cardinality and skewed: one hot key has a third of the rows. Timestamps use coarse intervals with
jitter of the smallest time unit, to produce ties and exact boundary values for every limit.
"""

from __future__ import annotations

import itertools
import json
import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 5, 12, 19, 30, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000

VALID_IDS = [
    "hot",
    "a",
    "A",
    "a ",
    "",
    " ",
    "7",
    "Zoë",
    "a😀b",
    'q"\\',
    "polygenelubricants",
    "😀" * 64,
    "b",
    "c",
]
IDS = ["hot"] * 7 + VALID_IDS + ["x" * 65, None]
NAMES = ["Ada", "Bo", "Cy", "Di"] * 3 + [
    "",
    " ",
    "é\n",
    "￿",
    "😀" * 255,
    "n" * 256,
    None,
]
OPS = ["c", "c", "u", "u", "u", "u", "d"] * 3 + ["r", "C", "u ", None]
MALFORMED_MESSAGES = [
    None,
    "",
    "  ",
    "null",
    "17",
    "[]",
    '"text"',
    "{",
    "oops",
    "{}",
    '{"op":"c"} junk',
    "{'op':'c'}",
]
INVALID_VALUES = [
    True,
    1.5,
    [],
    {"userId": "a"},
    "",
    "soon",
    "2025-13-40T25:00:00Z",
    "2025-05-12",
    None,
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_IMAGE_TYPE = pa.struct(
    {
        "user_id": pa.string(),
        "name": pa.string(),
        "created_ms": pa.int64(),
        "modified_ms": pa.int64(),
    }
)


def write_tables(output_dir: Path, seed: int, size: int = 600) -> None:
    """Write all input tables, the largest with about ``size`` rows."""
    generator = _EdgeCaseGenerator(seed, size)
    tables = {
        "user_changes": generator.user_changes(),
        "change_topic": generator.change_topic(),
        "topic_partitions": generator.topic_partitions(),
        "change_lines": generator.change_lines(),
        "staged_changes": generator.staged_changes(),
        "enriched_user": generator.enriched_user(),
        "legacy_users": generator.legacy_users(),
        "user_lookup": generator.user_lookup(),
        "enrichment_errors": generator.enrichment_errors(),
        "sink_metrics": generator.sink_metrics(),
        "sink_log": generator.sink_log(),
    }
    for name, rows in tables.items():
        rows = list(rows)
        if name not in (
            "topic_partitions",
            "change_lines",
            "enriched_user",
            "user_lookup",
        ):
            rows += generator.sample(rows, len(rows) // 10) + [
                generator.choice(rows)
            ] * (len(rows) // 5 * (seed % 2))
        generator.shuffle(rows)
        schema = pa.schema([(column, _infer_arrow_type(column)) for column in rows[0]])
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


def _infer_arrow_type(column: str) -> pa.DataType:
    if column.endswith(("_at", "_timestamp", "_from")):
        return _TIMESTAMP_TYPE
    if column.endswith("_image"):
        return _IMAGE_TYPE
    if column.endswith("_retries"):
        return pa.int32()
    is_numeric = (
        column.endswith(("_ms", "_id", "_no", "_offset", "seq", "records"))
        and column != "user_id"
    )
    return pa.int64() if is_numeric else pa.string()


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int, size: int):
        super().__init__(seed)
        self.size = size

    def arrivals(self, count: int) -> Iterator[tuple[int, datetime]]:
        """Yield strictly increasing sequence numbers with non-decreasing arrival times."""
        seq, base_time, arrived_at = 0, START, START
        for _ in range(count):
            seq += self.choice([1, 1, 2, 10**9])
            base_time += timedelta(
                seconds=self.choice([0, 0, 0, 5, 5, 10, 30, 60, 180])
            )
            arrived_at = max(
                arrived_at,
                base_time + timedelta(microseconds=self.choice([0, 0, 0, 0, 1, -1])),
            )
            yield seq, arrived_at

    def event_ms(self, arrived_at: datetime) -> int | None:
        rounded_ms = round(arrived_at.timestamp()) * 1000
        lags = [0, 0, 0, 0, 4_999, 5_000, 5_001, 60_000, 300_000, 900_000, -1_000]
        return self.choice(
            [rounded_ms - lag for lag in lags] + [0, None, rounded_ms // 1000]
        )

    def row_ms(self) -> int | None:
        return self.choice(
            [None, 0, START_MS - 1_000, START_MS - 1_000, START_MS - 999, -5]
        )

    def image(self) -> dict:
        timestamps = {"created_ms": self.row_ms(), "modified_ms": self.row_ms()}
        return {"user_id": self.choice(IDS), "name": self.choice(NAMES), **timestamps}

    def content(self, arrived_at: datetime) -> dict:
        op = self.choice(OPS)
        before = self.image()
        after = self.image()
        if self.random() < 0.9:
            before["user_id"] = after["user_id"]
        default_images = {"c": (None, after), "d": (before, None)}.get(
            op, (before, after)
        )
        edge_case_images = [
            (None, None),
            (before, None),
            (before, after),
            (before, dict.fromkeys(after)),
        ]
        before, after = (
            default_images if self.random() < 0.9 else self.choice(edge_case_images)
        )
        return {
            "op": op,
            "before_image": before,
            "after_image": after,
            "event_ms": self.event_ms(arrived_at),
        }

    def envelope(self, arrived_at: datetime) -> str | None:
        if self.random() < 0.05:
            return self.choice(MALFORMED_MESSAGES)
        event = self.content(arrived_at)
        fields = {
            "op": event["op"],
            "before": self.spelled_image(event["before_image"]),
            "after": self.spelled_image(event["after_image"]),
            "timestamp": self.spelled_time(event["event_ms"], iso=True),
        }
        extra_fields = {"Timestamp": 1, "source": {"op": 1, "deep": None}, "a.b": None}
        payload = json.dumps(
            self.mangled(fields, extra_fields), ensure_ascii=self.random() < 0.5
        )
        return (
            payload if self.random() < 0.98 else payload[: self.randrange(len(payload))]
        )

    def spelled_image(self, image: dict | None) -> dict | None:
        if image is None:
            return None
        fields = {
            "userId": (
                self.choice([7, "7"]) if image["user_id"] == "7" else image["user_id"]
            ),
            "name": image["name"],
            "createdTimestamp": self.spelled_time(image["created_ms"]),
            "lastModifiedTimestamp": self.spelled_time(image["modified_ms"]),
        }
        extra_fields = {
            "locale": self.choice(["fi", "", None, 3]),
            "tier": self.choice(["top", None]),
            "é": 1,
        }
        return self.mangled(fields, extra_fields)

    def spelled_time(self, epoch_ms: int | None, iso: bool = False) -> int | str | None:
        if epoch_ms is None:
            return None
        utc_time = datetime.fromtimestamp(0, UTC) + timedelta(
            milliseconds=epoch_ms, microseconds=999
        )
        offset_time = utc_time.astimezone(timezone(timedelta(hours=-7.5)))
        iso_strings = [
            utc_time.isoformat().replace("+00:00", "Z"),
            offset_time.isoformat(),
        ]
        return self.choice(
            [epoch_ms, epoch_ms, str(epoch_ms)] + (iso_strings if iso else [])
        )

    def mangled(self, fields: dict, extra_fields: dict) -> dict:
        """Shuffle the fields, occasionally dropping one, injecting an invalid value or adding unknown fields."""
        pairs = [
            (name, self.choice(INVALID_VALUES) if self.random() < 0.01 else value)
            for name, value in fields.items()
        ]
        pairs = [pair for pair in pairs if self.random() < 0.98]
        pairs += [pair for pair in extra_fields.items() if self.random() < 0.04]
        self.shuffle(pairs)
        return dict(pairs)

    def user_changes(self) -> Iterator[dict]:
        events = []
        for seq, arrived_at in self.arrivals(self.size):
            events.append(
                self.choice(events[-25:])
                if events and self.random() < 0.15
                else self.content(arrived_at)
            )
            batch_id = (arrived_at - START) // timedelta(minutes=5)
            yield {
                "seq": seq,
                "batch_id": batch_id,
                "msg_key": self.choice(IDS),
                **events[-1],
                "arrived_at": arrived_at,
            }

    def change_topic(self) -> Iterator[dict]:
        offsets = {partition: itertools.count(0, 3) for partition in (0, 1, 2, 9)}
        for _, arrived_at in self.arrivals(self.size):
            partition = self.choice(list(offsets))
            yield {
                "log_offset": next(offsets[partition]),
                "partition_id": partition,
                "topic": "users:all",
                "msg_key": None if partition == 2 else self.choice(IDS),
                "msg_value": self.envelope(arrived_at),
                "appended_at": arrived_at,
            }

    def topic_partitions(self) -> Iterator[dict]:
        for partition, offset in enumerate([None, 150, 10**6, 0, None]):
            yield {"partition_id": partition, "committed_offset": offset}

    def change_lines(self) -> Iterator[dict]:
        paths = ["big.jsonl"] * 4 + [
            "Big.jsonl",
            "a b+c%20.jsonl",
            "_hidden",
            "12:30=é😀.jsonl",
            "12:30=é￮",
            "in/deep",
        ]
        for line_no, arrived_at in self.arrivals(self.size):
            yield {
                "file_name": self.choice(paths),
                "line_no": line_no,
                "line_text": self.envelope(arrived_at) or "",
            }

    def staged_changes(self) -> Iterator[dict]:
        for seq, arrived_at in self.arrivals(self.size // 2):
            user_id = self.choice(
                [self.choice(IDS), f"rare-{self.randrange(self.size // 4)}"]
            )
            yield {
                "seq": seq,
                "op": self.choice(OPS),
                "user_id": user_id,
                "name": self.choice(NAMES),
                "enriched_data": self.choice(["rich"] * 5 + ["", "😀" * 20_000, None]),
                "created_ms": self.row_ms() or 0,
                "modified_ms": self.row_ms() or 0,
                "event_ms": self.event_ms(arrived_at) or 0,
            }

    def enriched_user(self) -> Iterator[dict]:
        for user_id in self.sample(VALID_IDS, 9) + [
            f"rare-{i}" for i in range(self.size // 8)
        ]:
            yield {
                "user_id": user_id,
                "name": self.choice(NAMES[:2]),
                "enriched_data": self.choice([f"ENRICHED-{user_id}", "gold", ""]),
                "created_timestamp": START - timedelta(seconds=1),
                "last_modified_timestamp": START
                + timedelta(seconds=self.choice([-1, -1, 3600])),
            }

    def legacy_users(self) -> Iterator[dict]:
        for _ in range(self.size // 3):
            yield self.image() | (
                {"user_id": f"rare-{self.randrange(self.size // 6)}"}
                if self.random() < 0.6
                else {}
            )

    def user_lookup(self) -> Iterator[dict]:
        for lookup_id in range(self.size // 4):
            delay = timedelta(
                minutes=15 * self.randrange(-4, 24), microseconds=self.choice([0, 0, 1])
            )
            yield {
                "lookup_id": lookup_id,
                "user_id": self.choice(IDS[:-4] + [None]),
                "profile_data": self.choice(["gold", "silver", "bronze", "", None]),
                "valid_from": START + delay,
            }

    def enrichment_errors(self) -> Iterator[dict]:
        for seq, arrived_at in self.arrivals(self.size // 2):
            yield {
                "seq": seq,
                "batch_id": (arrived_at - START) // timedelta(minutes=1),
                "user_id": self.choice(IDS),
                "msg_value": self.envelope(arrived_at),
                "reason": self.choice(["lookup_miss", "skipped", "unknown", None]),
            }

    def sink_metrics(self) -> Iterator[dict]:
        attempt_ids = self.sample(range(10 * self.size), self.size)
        for attempt_id, (_, logged_at) in zip(attempt_ids, self.arrivals(self.size)):
            yield {
                "attempt_id": attempt_id,
                "writer": self.choice(
                    ["w", "w", "w", "W", "w ", "", f"brief-{logged_at.hour}"]
                ),
                "logged_at": logged_at,
                "run_no": self.randrange(1, 6),
                "status": self.choice(["SUCCESS"] * 6 + ["FAILED"] * 6 + ["failed"]),
                "records": self.randrange(100),
                "apply_ms": self.choice([None, 5]),
                "commit_ms": self.choice([None, 0, 7]),
                "total_ms": self.choice([0, 10, 10, 10, 11, 30, 31, 33, 900]),
                "sql_retries": self.randrange(3),
                "commit_retries": 3,
            }

    def sink_log(self) -> Iterator[dict]:
        for line_no, logged_at in self.arrivals(self.size):
            run_no = self.randrange(1, 3)
            number = self.choice(
                ["0", "007", "999999999", "1234567890", "12", "-1", "٣"]
            )
            progress = f"runCount = {run_no} - Record processed user = 4 - durationMs = {number}"
            commit = (
                f"runCount = {run_no} - DB COMMIT {self.choice(['SUCCESS', 'FAILED'])} - records = {number}"
                " - totalDurationMs =9 - commitDurationMs =8 - sqlRetries = 1 - commitRetries = 2"
            )
            lines = [progress, commit] * 4 + [
                commit + "\n",
                " " + commit,
                commit.lower(),
                commit[:-2],
                "",
            ]
            line_key = {"writer": self.choice("wwW"), "line_no": line_no}
            yield {**line_key, "logged_at": logged_at, "line_text": self.choice(lines)}
