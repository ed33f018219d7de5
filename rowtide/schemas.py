"""Schemas of the tables that the jobs read and write."""

IMAGE_TYPE = (
    "struct<user_id: string, name: string, created_ms: bigint, modified_ms: bigint>"
)

# Decoded changes in arrival order (seq), with before and after row images.
USER_CHANGES_SCHEMA = f"""
    seq bigint, batch_id bigint, msg_key string, op string, before_image {IMAGE_TYPE}, after_image {IMAGE_TYPE},
    event_ms bigint, arrived_at timestamp
"""

# Raw topic records; msg_value is a JSON envelope.
CHANGE_TOPIC_SCHEMA = """
    log_offset bigint, partition_id bigint, topic string, msg_key string, msg_value string, appended_at timestamp
"""

# Messages, including redeliveries, from a topic whose row image schema evolves.
EVOLVING_TOPIC_SCHEMA = """
    delivery_no bigint, partition_id bigint, log_offset bigint, msg_key string, msg_value string, appended_at timestamp
"""

# Topic partitions and the consumer's committed offset for each.
TOPIC_PARTITIONS_SCHEMA = "partition_id bigint, committed_offset bigint"

# One row per line of the exported JSON Lines files.
CHANGE_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

# Flattened, enriched changes; missing timestamps are stored as 0.
STAGED_CHANGES_SCHEMA = """
    seq bigint, op string, user_id string, name string, enriched_data string,
    created_ms bigint, modified_ms bigint, event_ms bigint
"""

# The target table. user_id is the primary key and all columns are non-null.
ENRICHED_USER_SCHEMA = """
    user_id string, name string, enriched_data string, created_timestamp timestamp, last_modified_timestamp timestamp
"""
USER_COLUMNS = (
    "user_id",
    "name",
    "enriched_data",
    "created_timestamp",
    "last_modified_timestamp",
)
UPDATED_COLUMNS = ("name", "enriched_data", "last_modified_timestamp")

# A full dump of the source system.
LEGACY_USERS_SCHEMA = (
    "user_id string, name string, created_ms bigint, modified_ms bigint"
)

# Versioned enrichment data; a null profile_data marks the profile as deleted.
USER_LOOKUP_SCHEMA = (
    "lookup_id bigint, user_id string, profile_data string, valid_from timestamp"
)

# Changes quarantined because enrichment failed.
ENRICHMENT_ERRORS_SCHEMA = (
    "seq bigint, batch_id bigint, user_id string, msg_value string, reason string"
)

# One row per commit attempt.
SINK_METRICS_SCHEMA = """
    attempt_id bigint, writer string, logged_at timestamp, run_no bigint, status string, records bigint,
    apply_ms bigint, commit_ms bigint, total_ms bigint, sql_retries int, commit_retries int
"""

# Raw writer log lines.
SINK_LOG_SCHEMA = "writer string, line_no bigint, logged_at timestamp, line_text string"

TABLE_SCHEMAS = {
    "user_changes": USER_CHANGES_SCHEMA,
    "change_topic": CHANGE_TOPIC_SCHEMA,
    "evolving_topic": EVOLVING_TOPIC_SCHEMA,
    "topic_partitions": TOPIC_PARTITIONS_SCHEMA,
    "change_lines": CHANGE_LINES_SCHEMA,
    "staged_changes": STAGED_CHANGES_SCHEMA,
    "enriched_user": ENRICHED_USER_SCHEMA,
    "legacy_users": LEGACY_USERS_SCHEMA,
    "user_lookup": USER_LOOKUP_SCHEMA,
    "enrichment_errors": ENRICHMENT_ERRORS_SCHEMA,
    "sink_metrics": SINK_METRICS_SCHEMA,
    "sink_log": SINK_LOG_SCHEMA,
}
