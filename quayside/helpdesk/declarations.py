"""The help desk's tables, feeds, schemas, keys and run schedule."""

from datetime import date

from quayside import (
    Delimited,
    FixedWidth,
    ForeignKey,
    JsonLines,
    Schema,
    ValueRules,
    daily,
)
from quayside.operators.merge import MergeSpec

RUNS = daily(date(2024, 3, 1), date(2024, 3, 14))
FIRST_WEEK, SECOND_WEEK = RUNS[:7], RUNS[7:]

# Warehouse table schemas before the first run.
TICKETS = Schema.of(
    id="int8",
    account_id="int8",
    queue_id="int8",
    status="text",
    subject="text",
    charge="numeric(12,2)",
    legacy_ref="text",
    updated_at="timestamp",
)
PAYMENTS = Schema.of(
    id="int8",
    account_id="int8",
    ticket_id="int8",
    amount="numeric(12,2)",
    currency="text",
    memo="text",
    paid_at="timestamp",
    ds="date",
)
ACCOUNTS = Schema.of(
    id="int8",
    parent_id="int8",
    account_name="text",
    tier="text",
    seats="int2",
    updated_at="timestamp",
    sales_area="text",
)
QUEUES = Schema.of(id="int8", queue_name="text")

ACCOUNT_FK = ForeignKey("account_id", "desk.accounts", "id")
QUEUE_FK = ForeignKey("queue_id", "desk.queues", "id")
TICKET_FK = ForeignKey("ticket_id", "desk.tickets", "id")
PARENT_ACCOUNT_FK = ForeignKey("parent_id", "desk.accounts", "id")
FOREIGN_KEYS = {
    "desk.tickets": [ACCOUNT_FK, QUEUE_FK],
    "desk.payments": [ACCOUNT_FK, TICKET_FK],
    "desk.accounts": [PARENT_ACCOUNT_FK],
}

# Columnar feeds: a change log, full snapshots, and an export that stores every value as text.
CHANGES = Schema.of(
    change_id="int8",
    ds="date",
    id="int8",
    account_id="int8",
    queue_id="int8",
    status="text",
    subject="text",
    charge="numeric(12,2)",
    updated_at="timestamp",
    channel="text",
)
TICKET_CHANGE = CHANGES.without("change_id", "ds")
SNAPSHOTS = Schema.of(
    id="int8",
    parent_id="int8",
    account_name="text",
    tier="text",
    seats="int4",
    updated_at="timestamp",
    locale="text",
    ds="date",
)
CONTACT_RECORD = Schema.of(
    email="varchar(64) NOT NULL",
    account_id="int8",
    revision="int4",
    score="float8",
    balance="numeric(10,2)",
    opted_in="bool",
    born_on="date",
    full_name="varchar(24)",
    note="varchar(256)",
    updated_at="timestamp",
    seen_ms="int8",
)
CONTACT_EXTRACTS = Schema.of(
    row_id="int8", ds="date", **dict.fromkeys(CONTACT_RECORD.names, "text")
)

# Text feeds, each archived as a table with one row per line of each source file.
LINE_ARCHIVE = Schema.of(object_key="text", line_no="int8", raw_line="text")
FEED_FORMATS = {
    "ticket_lines": JsonLines(line_end="\n"),
    "payment_lines": Delimited(",", header_lines=1, line_end="\n"),
    "usage_lines": Delimited("|", quote=None, line_end="\n"),
}
TICKET_RECORD = Schema.of(
    id="int8",
    account_id="int8",
    queue_id="int8",
    status="varchar(12)",
    subject="varchar(64)",
    charge="numeric(12,2)",
    updated_at="timestamp",
    channel="varchar(16)",
    tags="text",
)
PAYMENT_RECORD = Schema.of(
    id="int8 NOT NULL",
    account_id="int8",
    ticket_id="int8",
    amount="numeric(12,2)",
    currency="varchar(3)",
    memo="varchar(120)",
    pay_method="varchar(16)",
    paid_at="timestamp",
)
USAGE_V1_RECORD = Schema.of(
    account_id="int8",
    metric="varchar(24)",
    quantity="numeric(14,3)",
    used_at="timestamp",
)
USAGE_V2_RECORD = Schema.of(
    account_id="int8",
    metric="varchar(24)",
    site="varchar(8)",
    quantity="numeric(14,3)",
    used_at="timestamp",
)

# Call records arrive as fixed-width text and are archived as the raw bytes of each line.
BYTE_ARCHIVE = Schema.of(object_key="text", line_no="int8", raw_bytes="bytea")
CALL_RECORD = Schema.of(
    call_id="int8 NOT NULL",
    account_id="int8",
    ticket_id="int8",
    agent="text",
    started_at="timestamp",
    seconds="int4",
    cost="numeric(8,4)",
    answered="bool",
    remark="text",
)
CALL_FORMAT = FixedWidth(
    widths=(12, 10, 12, 20, 19, 6, 10, 1, 40), encodings={"calls/latin1/": "ISO-8859-1"}
)
ARCHIVE_FORMATS = FEED_FORMATS | {"call_lines": CALL_FORMAT}

# Types allowed in the schema files written by the help desk's exporters.
EXPORTED_TYPES = (
    "text",
    "varchar(n)",
    "int2",
    "int4",
    "int8",
    "numeric(p,s)",
    "float8",
    "bool",
    "date",
    "timestamp",
)

INPUT_TABLES = {
    "tickets": TICKETS,
    "payments": PAYMENTS,
    "accounts": ACCOUNTS,
    "queues": QUEUES,
    "ticket_changes": CHANGES,
    "account_snapshots": SNAPSHOTS,
    "contact_extracts": CONTACT_EXTRACTS,
    "schema_docs": Schema.of(schema_key="text", doc_text="text"),
    **dict.fromkeys(FEED_FORMATS, LINE_ARCHIVE),
    "call_lines": BYTE_ARCHIVE,
}

TRUNCATION_RULES = ValueRules(truncate_strings=True)
# The legacy ticket and payment tables have no length limits, so enforce those in the feed schemas.
TICKET_RULES = ValueRules(truncate_strings=True, declared_limits=True)
PAYMENT_RULES = ValueRules(declared_limits=True)

MATCH_BY_VERSION = MergeSpec("id", "updated_at")
# Break version ties by keeping the most recently delivered record.
MATCH_BY_VERSION_AND_DELIVERY = MergeSpec(
    "id", "updated_at", tie_breakers=("ds", "change_id")
)
