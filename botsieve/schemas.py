"""Table schemas shared across jobs."""

LINE = "value STRING"
EVENT = "unix_time TIMESTAMP, category_id INT, ip STRING, type STRING"
RECEIVED_EVENT = f"received_at TIMESTAMP, {EVENT}"
TAGGED_EVENT = (
    "ip STRING, category_id INT, unix_time TIMESTAMP, type STRING, is_bot BOOLEAN"
)
LOG_LINE = "file_name STRING, line_no BIGINT, value STRING"
RECORD_KEY = "partition_id BIGINT, record_offset BIGINT"
TOPIC_RECORD = f"{RECORD_KEY}, received_at TIMESTAMP, record_key BINARY, payload BINARY"
OFFSET_COMMIT = (
    "group_name STRING, partition_id BIGINT, committed_at TIMESTAMP, next_offset BIGINT"
)
REGISTRY = "ip STRING, requests BIGINT, added_time BIGINT"
REGISTRY_CHANGE = "change_id BIGINT, changed_at TIMESTAMP, change_kind STRING, ip STRING, requests BIGINT"
CHANGE_ARRIVAL = "change_id BIGINT, received_at TIMESTAMP"
JOURNAL = (
    "batch_time TIMESTAMP, ip STRING, cause STRING, requests BIGINT, added_time BIGINT"
)
REGISTRY_HASH = "hash_key STRING, field_name STRING, field_value STRING"
LABEL = "ip STRING, bot_label BOOLEAN, holdout BOOLEAN"
