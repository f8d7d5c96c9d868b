"""The tables and topics of the payments backend. Jobs define their own output tables."""

from dataclasses import replace

from txnflow.sources.table import Table

# Topic names used by the backend's producers and consumers.
PAYMENTS_TOPIC = "payments.events"
TRANSFERS_TOPIC = "transfers.events"
ALERTS_TOPIC = "alerts.suspect"
CHANGES_TOPIC = "dbz-outbox.pos.outbox"
REQUESTS_TOPIC = "backend.events"
CHAT_TOPIC = "chat.messages"
MONEY_TOPICS = (PAYMENTS_TOPIC, TRANSFERS_TOPIC)

POSITION = ("kafka_partition", "kafka_offset")

PAYMENTS = Table(
    "payments",
    "id string, type string, amount double, currency string, account_id string, payload string,"
    " created_at timestamp",
    key=("id",),
    sought_by="id",
)
TRANSFERS = Table(
    "transfers",
    "id string, type string, amount double, from_account string, to_account string, payload string,"
    " created_at timestamp",
    key=("id",),
    sought_by="id",
)
API_REQUESTS = Table(
    "api_requests",
    "request_id bigint, received_at timestamp, route string, target_id string, body string",
    key=("request_id",),
)
OUTBOX = Table(
    "outbox",
    "id bigint, aggregate_type string, aggregate_id string, type string, payload string, sent boolean,"
    " created_at timestamp, event_type string",
    key=("id",),
    dated_by="created_at",
)
TOPIC_RECORDS = Table(
    "topic_records",
    "topic string, kafka_partition int, kafka_offset bigint, record_key string, record_value string,"
    " record_ts timestamp",
    key=("topic", *POSITION),
    dated_by="record_ts",
    folders=("producer", "channel"),
)
ALERTS = Table(
    "alerts",
    "id bigint, event_id string, alert_type string, source_type string, amount double, payload string,"
    " kafka_partition int, kafka_offset bigint, created_at timestamp",
    key=("id",),
)
USERS = Table(
    "app_users",
    "id string, email string, hashed_password string, role string, first_name string, last_name string,"
    " is_active boolean, created_at timestamp",
    key=("id",),
)
AUTH_EVENTS = Table(
    "auth_events",
    "event_id bigint, ts timestamp, kind string, client_ip string, email string, password_ok boolean,"
    " token string, challenge_value int, reply string",
    key=("event_id",),
)
CONVERSATIONS = Table(
    "chat_conversations", "id bigint, type string, created_at timestamp", key=("id",)
)
MESSAGES = Table(
    "chat_messages",
    "id bigint, content string, sender string, sent_at timestamp, conversation_id bigint",
    key=("id",),
)
REQUEST_EVENTS = Table(
    "request_events",
    "doc_id bigint, ts timestamp, endpoint string, status_code int, latency_ms int, amount double,"
    " user_id string, job_tag string",
    key=("doc_id",),
    dated_by="ts",
)
LOG_LINES = Table(
    "log_lines",
    "file_path string, line_no bigint, line string",
    key=("file_path", "line_no"),
)
SERVICE_LOG_LINES = replace(LOG_LINES, name="service_log_lines")
ARRIVING_RECORDS = replace(TOPIC_RECORDS, name="arriving_records")
FRAUD_LABELS = Table(
    "fraud_labels",
    "label_id bigint, kind string, event_id string, fraud boolean, labelled_at timestamp",
    key=("label_id",),
)
