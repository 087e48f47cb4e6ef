"""DuckDB SQL fragments shared by the reference queries."""

_RFC_3339 = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"


def strip(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def uuid(kind: str, *parts: str) -> str:
    """Build SQL that derives the same id from ``parts`` as ``stable_uuid``."""
    prefixed_parts = ", ".join(f"length({part}::VARCHAR), {part}" for part in parts)
    return (
        f"regexp_replace(sha256(concat_ws(':', '{kind}', {prefixed_parts})), "
        r"'^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*', '\1-\2-8\3-8\4-\5')"
    )


def json_object(text: str) -> str:
    """Build SQL that returns ``text`` if it is a JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}, NULL) END"


def json_field(name: str, data_type: str = "string") -> str:
    """Build SQL that selects field ``name`` of JSON object ``doc``, or null on a type mismatch."""
    json_type = f"json_type(doc, '$.{name}')"
    text = f"json_extract_string(doc, '$.{name}')"
    condition, value = {
        "string": (f"{json_type} = 'VARCHAR'", text),
        "bigint": (
            f"{json_type} IN ('BIGINT', 'UBIGINT')",
            f"TRY_CAST({text} AS BIGINT)",
        ),
        "timestamp": (
            f"regexp_full_match({text}, '{_RFC_3339}')",
            f"TRY_CAST({text} AS TIMESTAMPTZ)",
        ),
    }[data_type]
    return f"CASE WHEN {condition} THEN {value} END AS {name}"


def decoded_topic_subquery(topic: str, **fields: str) -> str:
    """Build a subquery of a topic's distinct records, with ``doc`` and the given fields."""
    columns = ", ".join(
        json_field(name, data_type) for name, data_type in fields.items()
    )
    return f"""(
    SELECT *, {columns}
    FROM (SELECT DISTINCT *, {json_object("payload")} AS doc
          FROM topic_records WHERE topic = '{topic}'))"""


_EVENT_FIELDS = {
    **dict.fromkeys(
        ["event_id", "event_type", "payment_id", "idempotency_key"], "string"
    ),
    **dict.fromkeys(
        ["source", "external_txn_id", "account_id", "currency", "state"], "string"
    ),
    "schema_version": "bigint",
    "amount_minor": "bigint",
    "created_at": "timestamp",
}
_WELL_TYPED = " AND ".join(
    f"({name} IS NOT NULL OR coalesce(json_type(doc, '$.{name}'), 'NULL') = 'NULL')"
    for name in _EVENT_FIELDS
)

VALIDATED_CTES = f"""
typed AS (
    SELECT *, doc IS NOT NULL AND {_WELL_TYPED}
        AND CASE coalesce(json_type(doc, '$.metadata'), 'NULL')
            WHEN 'OBJECT' THEN list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.metadata.*'))
            WHEN 'NULL' THEN true ELSE false END AS well_formed
    FROM {decoded_topic_subquery("payments.received", **_EVENT_FIELDS)}),
screened AS (
    SELECT *, CASE
        WHEN well_formed AND payment_id <> '' AND account_id <> '' AND currency <> '' THEN 'VALID'
        WHEN well_formed OR regexp_full_match(payload, '\\s*null\\s*') THEN 'MALFORMED'
        ELSE 'UNPARSEABLE' END AS verdict
    FROM typed),
valid_events AS (
    SELECT * REPLACE (
        coalesce(amount_minor, 0) AS amount_minor, coalesce(created_at, appended_at) AS created_at)
    FROM screened WHERE verdict = 'VALID'),
first_events AS (
    SELECT * FROM valid_events QUALIFY record_id = min(record_id) OVER (PARTITION BY payment_id))"""

CONSUMED_CTES = f"""{VALIDATED_CTES},
consumed AS (
    SELECT *, CASE
        WHEN verdict <> 'VALID' THEN verdict
        WHEN consumer_group <> 'ledger-consumer' THEN NULL
        WHEN coalesce(amount_minor, 0) <= 0 THEN 'AMOUNT_NOT_POSITIVE'
        WHEN payment_id NOT IN (SELECT payment_id FROM payments) THEN 'NOT_FOUND' END AS error
    FROM (SELECT *, unnest(['ledger-consumer', 'fraud-consumer', 'notification-consumer'])
              AS consumer_group FROM screened))"""

LABELS_CTE = """
labels AS (
    SELECT payment_id, last(is_fraud ORDER BY reviewed_at, review_id) AS is_fraud
    FROM fraud_reviews WHERE is_fraud IS NOT NULL GROUP BY payment_id)"""

INSTRUMENT_EXPR = """source || ':' || nullif(CASE source
    WHEN 'CARD' THEN metadata['card_number'] WHEN 'UPI' THEN metadata['upi_id'] END, '')"""

BATCH_AGGREGATES = (
    "TRY_CAST(sum(amount_minor) AS BIGINT) AS total_minor, count(*) AS txn_count"
)
