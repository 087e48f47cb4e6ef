"""Build, inspect, repair and replay dead-letter queue (DLQ) records."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    left,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    transform,
    translate,
    when,
)

from tallyrail.functions.columns import (
    with_columns_no_pushdown,
    first_matching_label,
    map_of,
)
from tallyrail.functions.ids import LOWER_CASE_UUID, fingerprint
from tallyrail.functions.json import json_object, get_raw_field, with_json_fields
from tallyrail.functions.text import null_to_empty, empty_to_null
from tallyrail.functions.times import timestamp_literal
from tallyrail.model import ConsumerGroup, Topic
from tallyrail.operators import events
from tallyrail.operators.lifecycle import NOT_FOUND, REPEAT
from tallyrail.plans.groups import Groups, first_per_key, join_lookup
from tallyrail.sources.scratch import checkpoint_dataframe

UNREADABLE = "UNREADABLE"
UNROUTABLE = "UNROUTABLE"
HANDLED = "HANDLED"

_REPLAY_REQUIRED_FIELDS = ("consumer_group", "original_topic", "original_payload")


@dataclass(frozen=True)
class ReplayFilter:
    """Selects dead letters to replay. ``error`` is a regex; unset fields match all records.

    ``routes`` lists the (topic, consumer group) pairs that selected records can be sent to.
    """

    consumer_group: str | None = None
    error: str | None = None
    failed_from: datetime | None = None
    failed_before: datetime | None = None
    routes: tuple[tuple[str, str], ...] | None = None

    def is_routable(self) -> Column:
        """Check whether a replay's ``topic`` and ``consumer_group`` match an allowed route."""
        routable = lit(self.routes is None)
        for topic, group in self.routes or ():
            routable |= (col("topic") == topic) & (col("consumer_group") == group)
        return routable

    def condition(self) -> Column:
        """Build the filter predicate for parsed dead letters."""
        predicate = lit(True)
        if self.consumer_group is not None:
            predicate &= col("consumer_group") == self.consumer_group
        if self.error is not None:
            predicate &= col("error").rlike(self.error)
        if self.failed_from is not None:
            predicate &= col("failed_at") >= timestamp_literal(self.failed_from)
        if self.failed_before is not None:
            predicate &= col("failed_at") < timestamp_literal(self.failed_before)
        return predicate


def build_envelopes(failed: DataFrame, failed_at: Column) -> DataFrame:
    """Build messages for the dead-letter topic, preserving the original record key.

    ``failed`` contains topic records with ``consumer_group``, ``error`` and ``attempts``. The
    payload is stored as a JSON string, so it can be restored byte for byte even if malformed.
    """
    envelope = json_object(
        col("topic").alias("original_topic"),
        col("record_key").alias("original_key"),
        col("payload").alias("original_payload"),
        "error",
        "attempts",
        failed_at.alias("failed_at"),
        "consumer_group",
    )
    key_columns = "record_id", "consumer_group", null_to_empty("payload")
    return failed.select(
        lit(Topic.DEAD_LETTERS).alias("topic"),
        fingerprint("failure", *key_columns).alias("message_key"),
        "record_key",
        envelope.alias("payload"),
        col("record_id").alias("origin_id"),
    )


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Parse dead-letter envelopes and add the failed event's payload format as ``form``.

    The format is TEXT for a JSON string or EMBEDDED for an object or array. In both cases
    ``original_payload`` is the event byte for byte. UNREADABLE records have null envelope fields.
    """
    has_route = col("consumer_group").isNotNull() & col("original_topic").isNotNull()
    unparsed_envelope = when(has_route & ~col("readable"), col("payload"))
    dead_letters = with_columns_no_pushdown(
        parse_dead_letters(records),
        raw=get_raw_field(unparsed_envelope, "original_payload"),
    )
    is_embedded = left("raw", lit(1)).isin("{", "[")
    form = first_matching_label(
        [("TEXT", col("readable")), ("EMBEDDED", is_embedded)], UNREADABLE
    )
    values = {name: col(name) for name in events.DEAD_LETTER_FIELDS}
    values["original_payload"] = coalesce("original_payload", "raw")
    fields = {name: when(form != UNREADABLE, value) for name, value in values.items()}
    return dead_letters.withColumns({"form": form, **fields}).drop("raw", "readable")


def parse_dead_letters(records: DataFrame) -> DataFrame:
    """Parse dead-letter envelope fields into columns. ``readable`` marks replayable records."""
    optional_fields = [
        name
        for name in events.DEAD_LETTER_FIELDS
        if name not in _REPLAY_REQUIRED_FIELDS
    ]
    return events.decode(
        records, Topic.DEAD_LETTERS, _REPLAY_REQUIRED_FIELDS, optional_fields
    )


def summarize(records: DataFrame) -> DataFrame:
    """Count dead letters by consumer group, topic and error, masking UUIDs in error messages."""
    dead_letters = events.decode(
        records, Topic.DEAD_LETTERS, (*_REPLAY_REQUIRED_FIELDS, "error", "failed_at")
    )
    readable = col("readable")
    masked_error = regexp_replace("error", f"(?i){LOWER_CASE_UUID}", "<id>")
    normalized = dead_letters.select(
        "record_id",
        null_to_empty(when(readable, col("consumer_group"))).alias("consumer_group"),
        null_to_empty(when(readable, col("original_topic"))).alias("original_topic"),
        when(readable, masked_error).otherwise(UNREADABLE).alias("error_kind"),
        when(readable, sha2("original_payload", 256)).alias("payload_hash"),
        when(readable, col("failed_at")).alias("failed_at"),
    )
    return (
        normalized.distinct()
        .groupBy("consumer_group", "original_topic", "error_kind")
        .agg(
            count("*").alias("letters"),
            count_distinct("payload_hash").alias("payloads"),
            F.min("failed_at").alias("first_failed_at"),
            F.max("failed_at").alias("last_failed_at"),
        )
    )


def find_failed_ledger_writes(records: DataFrame) -> DataFrame:
    """Extract payment IDs from the ledger consumer's errors. The result may contain duplicates."""
    dead_letters = events.decode(
        records, Topic.DEAD_LETTERS, ("consumer_group", "error")
    )
    payment_id = empty_to_null(regexp_extract("error", LOWER_CASE_UUID, 0)).alias(
        "payment_id"
    )
    return (
        dead_letters.filter(col("consumer_group") == ConsumerGroup.LEDGER)
        .select(payment_id)
        .dropna()
    )


def build_replay_records(
    dead_letters: DataFrame, outbox: DataFrame, repairs: DataFrame | None = None
) -> DataFrame:
    """Build one replay record per distinct readable dead letter from ``parse_dead_letters``.

    The payload is, in order of precedence: the ``proposed_payload`` in ``repairs`` matched on
    ``record_key`` and ``original_payload``, the payment's outbox event, or the original payload.
    """
    dedup_keys = (*_REPLAY_REQUIRED_FIELDS, "original_key")
    deduplicated = (
        dead_letters.filter("readable")
        .withColumn("original_key", null_to_empty("original_key"))
        .groupBy(*dedup_keys)
        .agg(
            F.min("record_id").alias("record_id"),
            count_distinct("record_id").alias("letters"),
        )
        .withColumn("letter_key", fingerprint("letter", *dedup_keys))
    )
    parsed = checkpoint_dataframe(
        with_json_fields(
            deduplicated, "original_payload", {"payment_id": "string"}
        ).withColumnsRenamed(
            {
                "payment_id": "aggregate_id",
                "original_topic": "topic",
                "original_key": "record_key",
            }
        )
    )
    event_keys = ["aggregate_id", "topic"]
    matching_events = outbox.join(
        parsed.select(*event_keys).distinct(), event_keys, "left_semi"
    )
    outbox_payloads = first_per_key(matching_events, event_keys, "outbox_id").select(
        *event_keys, "payload"
    )
    enriched = join_lookup(parsed, outbox_payloads, event_keys)
    payload_columns = ["payload", "original_payload"]
    if repairs is not None:
        repair_keys = ["record_key", "original_payload"]
        approved_repairs = repairs.groupBy(*repair_keys).agg(
            F.min("proposed_payload").alias("fix")
        )
        enriched = enriched.join(approved_repairs, repair_keys, "left")
        payload_columns.insert(0, "fix")
    payload = coalesce(*payload_columns)
    return enriched.select(
        "letter_key",
        "record_id",
        "consumer_group",
        "topic",
        "record_key",
        payload.alias("payload"),
        (payload != col("original_payload")).alias("corrected"),
        "letters",
    )


def get_replay_outcomes(
    replays: DataFrame, receipts: DataFrame, new_legs: DataFrame
) -> DataFrame:
    """Return the consumer outcome of each replay, keyed by its dead letter's ``record_id``.

    ``outcome`` is the consumer's error, REPEAT if it handled an earlier replay of the payment,
    or HANDLED. ``legs_added`` counts the ledger's ``new_legs`` for the replay that created them.
    """
    origins = replays.select("record_id", "origin_id").distinct()
    replay_receipts = checkpoint_dataframe(
        receipts.distinct().join(origins, "record_id")
    )
    record_id = col("record_id")
    is_handled = col("error").isNull()
    # The ledger consumer posts a payment even if the subsequent payment lookup fails.
    is_posted = is_handled | (col("error") == NOT_FOUND)
    legs_by_payment = new_legs.groupBy(
        lit(ConsumerGroup.LEDGER).alias("consumer_group"), "payment_id"
    )
    enriched = (
        Groups.of(replay_receipts, ["consumer_group", "payment_id"])
        .with_totals(
            first_handled=F.min(when(is_handled, record_id)),
            first_posted=F.min(when(is_posted, record_id)),
        )
        .join(legs_by_payment.count())
        .rows()
    )
    outcome = first_matching_label(
        [(HANDLED, record_id == col("first_handled"))], REPEAT
    )
    legs_added = when(record_id == col("first_posted"), col("count"))
    return enriched.select(
        col("origin_id").alias("record_id"),
        "consumer_group",
        coalesce("error", outcome).alias("outcome"),
        "payment_id",
        coalesce(legs_added, lit(0)).alias("legs_added"),
    )


def propose_repairs(records: DataFrame, payments: DataFrame) -> DataFrame:
    """Propose one repair per distinct invalid payment event in the dead-letter queue.

    ``method`` gives the source of ``proposed_payload``, from most to least reliable:

    * PAYMENT_ID or IDEMPOTENCY_KEY: rebuilt from the stored payment that the payload references.
    * ID_PREFIX: the payload is truncated mid-ID, and exactly one of the account's payments matches.
    * SYNTAX: no stored payment matches, but the payload is valid once its quoting is fixed.
    * NONE: no repair is available.

    ``conflicts`` lists the fields whose recoverable values differ from the stored payment.
    """
    dead_letters = parse_dead_letters(records).filter(
        col("readable") & (col("original_topic") == Topic.RECEIVED)
    )
    payloads = dead_letters.groupBy(
        null_to_empty("original_key").alias("record_key"), "original_payload"
    ).agg(
        F.min("record_id").alias("record_id"),
        count_distinct("record_id").alias("letters"),
    )
    invalid_records = checkpoint_dataframe(
        _validate_payload(payloads, col("original_payload"))
        .filter(~events.is_valid())
        .select(*payloads.columns, col("verdict").alias("damage"))
    )
    syntax_repairs = (
        _validate_payload(invalid_records, _repair_json_syntax(col("original_payload")))
        .filter(events.is_valid())
        .select("record_id", struct("payment_id", "payload").alias("mended"))
    )
    matches = checkpoint_dataframe(_match_payments(invalid_records, payments))
    matched_payments = checkpoint_dataframe(
        payments.join(matches.select("payment_id"), "payment_id", "left_semi")
    )
    rebuilt_events = events.received_events(matched_payments).selectExpr(
        "aggregate_id AS payment_id", "payload"
    )
    compared_fields = ("account_id", "amount_minor", "currency")
    lookup_repairs = matches.join(
        matched_payments.select("payment_id", *compared_fields), "payment_id"
    ).join(rebuilt_events, "payment_id")
    conflicts = [
        when(_extract_field(name) != col(name).cast("string"), name)
        for name in ("payment_id", *compared_fields)
    ]
    fallback_method = first_matching_label(
        [("SYNTAX", col("mended").isNotNull())], otherwise="NONE"
    )
    return (
        invalid_records.join(lookup_repairs, "record_id", "left")
        .join(syntax_repairs, "record_id", "left")
        .select(
            "record_id",
            "record_key",
            "letters",
            "damage",
            coalesce("method", fallback_method).alias("method"),
            coalesce("payment_id", "mended.payment_id").alias("payment_id"),
            concat_ws(",", *conflicts).alias("conflicts"),
            "original_payload",
            coalesce("payload", "mended.payload").alias("proposed_payload"),
        )
    )


def _validate_payload(df: DataFrame, payload: Column) -> DataFrame:
    """Validate ``payload`` as if it came from a record on the received topic."""
    null_timestamp = lit(None).cast("timestamp")
    return events.screen(
        df.withColumns(
            {
                "topic": lit(Topic.RECEIVED),
                "payload": payload,
                "appended_at": null_timestamp,
            }
        )
    )


def _repair_json_syntax(text: Column) -> Column:
    """Extract the outermost JSON object, then fix single quotes and a quoted amount."""
    body = regexp_extract(text, r"(?s)\A[^{]*(\{.*\})", 1)
    requoted = when(body.contains('"'), body).otherwise(translate(body, "'", '"'))
    return regexp_replace(requoted, r'("amount_minor"\s*:\s*)"(-?[0-9]+)"', "$1$2")


def _extract_field(field: str, ending: str = r"""(?:["']|\s*[,}])""") -> Column:
    """Extract a field's value from ``original_payload`` if ``ending`` follows it, else null."""
    pattern = rf"""["']{field}["']\s*:\s*+["']?+([^"',}}\s]++){ending}"""
    return empty_to_null(regexp_extract("original_payload", pattern, 1))


def _match_payments(invalid_records: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each invalid record's highest-priority unique payment match and its ``method``."""
    id_prefix = _extract_field("payment_id", ending=r"\z")
    keys_by_method = {
        "PAYMENT_ID": array(_extract_field("payment_id")),
        "IDEMPOTENCY_KEY": array(_extract_field("idempotency_key")),
        "ID_PREFIX": array(id_prefix, "record_key"),
    }
    exploded_keys = posexplode(map_of(keys_by_method)).alias("rank", "method", "clue")
    lookup_keys = invalid_records.select("record_id", exploded_keys).filter(
        col("clue")[0].isNotNull()
    )

    # Truncate each payment ID to every prefix length seen for its account.
    lengths = invalid_records.filter(id_prefix.isNotNull()).groupBy(
        col("record_key").alias("account_id")
    )
    lengths = lengths.agg(collect_set(F.length(id_prefix)).alias("lengths"))
    prefix_keys = transform(
        "lengths", lambda length: array(left("payment_id", length), "account_id")
    )
    prefix_candidates = join_lookup(
        payments.select("payment_id", "account_id"), lengths, ["account_id"], "inner"
    )
    exact_keys = {
        "PAYMENT_ID": array("payment_id"),
        "IDEMPOTENCY_KEY": array("idempotency_key"),
    }
    candidates = payments.select(
        "payment_id", explode(map_of(exact_keys)).alias("method", "clue")
    ).union(
        prefix_candidates.select("payment_id", lit("ID_PREFIX"), explode(prefix_keys))
    )
    # Drop keys that match multiple payments before the join to avoid fan-out.
    join_keys = ["method", "clue"]
    unique_candidates = (
        candidates.join(
            lookup_keys.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        .groupBy(*join_keys)
        .agg(F.min("payment_id").alias("payment_id"), count("*").alias("fits"))
        .filter(col("fits") == 1)
    )
    matches = join_lookup(lookup_keys, unique_candidates, join_keys, "inner")
    return first_per_key(matches, ["record_id"], "rank").select(
        "record_id", "method", "payment_id"
    )
