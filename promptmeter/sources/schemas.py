"""Input table schemas. Payloads and attributes are stored as JSON strings because their structure varies by row."""

LOG_ENTRIES = "insert_id string, log_name string, entry_time timestamp, receive_time timestamp, trace string, json_payload string"

TRACE_SPANS = (
    "span_id string, trace_id string, parent_span_id string, span_name string, "
    "start_time timestamp, end_time timestamp, json_attributes string"
)

ARCHIVE_LINES = "file_path string, line_no bigint, line_text string"

AGENT_DIRECTORY = (
    "agent_id string, engine_id string, display_name string, update_time timestamp"
)

METHOD_ROUTES = "method_name string, product string, dataset_name string"

WAREHOUSE_ROWS = "insert_id string, dataset_name string, shard_name string, entry_time timestamp, trace string, json_payload string"

# The subset of the warehouse's typed chat schema needed to resolve trace owners.
TYPED_CHATS = (
    "entry_time timestamp, trace string, payload struct<useriamprincipal: string, "
    "request: struct<query: struct<text: string, parts: array<struct<text: string>>>>>"
)
