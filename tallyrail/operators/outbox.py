"""Outbox backlog, publish latency and delivery checks."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    timestamp_micros,
    unhex,
    unix_micros,
    when,
)

from tallyrail.functions.columns import ceil_div, first_matching_label
from tallyrail.functions.times import (
    HOUR,
    floor_time,
    timestamp_literal,
    to_micros,
    micros_between,
)
from tallyrail.model import Topic
from tallyrail.plans.groups import Groups, first_per_key, join_lookup
from tallyrail.plans.ranks import percentile, rank_values
from tallyrail.plans.scans import row_number, running_min
from tallyrail.sources.scratch import held

RELAY_BATCH_SIZE = 100


def filter_pending(outbox: DataFrame) -> DataFrame:
    """Return the unpublished outbox rows."""
    return outbox.filter(col("published_at").isNull())


def get_oldest_pending(
    outbox: DataFrame, batch_size: int = RELAY_BATCH_SIZE
) -> DataFrame:
    """Return the next ``batch_size`` rows to publish, numbered by ``queue_position``."""
    batch = filter_pending(outbox).orderBy("outbox_id").limit(batch_size)
    position = F.row_number().over(Window.orderBy("outbox_id")).cast("bigint")
    return batch.withColumn("queue_position", position)


def to_messages(outbox_rows: DataFrame) -> DataFrame:
    """Convert outbox rows to topic messages, reusing their ids to preserve order."""
    return outbox_rows.selectExpr(
        "topic",
        "outbox_id AS record_id",
        "partition_key AS record_key",
        "payload",
        "outbox_id AS origin_id",
    )


def find_lost_events(outbox: DataFrame, records: DataFrame) -> DataFrame:
    """Find received events marked as published whose payload matches no topic record."""
    is_received = col("topic") == Topic.RECEIVED
    published = outbox.filter(is_received & col("published_at").isNotNull())
    delivered = _with_digest(records.filter(is_received)).select("digest").distinct()
    sent = _with_digest(published).select("outbox_id", "digest")
    lost_ids = held(
        join_lookup(sent, delivered, ["digest"], "left_anti").select("outbox_id")
    )
    return published.join(lost_ids, "outbox_id", "left_semi")


def find_payments_without_event(payments: DataFrame, outbox: DataFrame) -> DataFrame:
    """Find payments that have no received event in the outbox.

    The anti join uses only ids, which avoids shuffling full payment rows when few are missing.
    """
    queued_ids = _filter_received_events(outbox).select("payment_id").distinct()
    missing_ids = held(
        payments.select("payment_id").join(queued_ids, "payment_id", "left_anti")
    )
    return payments.join(missing_ids, "payment_id", "left_semi")


def get_publish_order(records: DataFrame) -> DataFrame:
    """Deduplicate relayed outbox rows and number them per topic and key as ``key_position``.

    Positions follow storage order (``file`` and ``row``), not record id.
    """
    deduped = first_per_key(records, ["origin_id"], "file", "row")
    by_key = Groups.of(deduped, ["topic", "record_key"], like=records).ordered_by(
        "file", "row"
    )
    return (
        by_key.with_scans(key_position=row_number())
        .rows()
        .selectExpr(
            "origin_id AS outbox_id",
            "topic",
            "record_key",
            "payload",
            "key_position",
            "appended_at AS published_at",
        )
    )


def publish_latency(outbox: DataFrame) -> DataFrame:
    """Compute exact publish latency percentiles per topic and creation hour."""
    keys = ["topic", "hour_start"]
    latencies = outbox.select(
        "outbox_id",
        "topic",
        floor_time("created_at", HOUR).alias("hour_start"),
        micros_between("created_at", "published_at").alias("wait"),
    )
    return (
        rank_values(Groups.of(latencies, keys), "wait", "outbox_id")
        .rows()
        .groupBy(*keys)
        .agg(
            count("*").alias("queued"),
            count("wait").alias("published"),
            percentile("wait", 50).alias("p50_micros"),
            percentile("wait", 99).alias("p99_micros"),
            F.max("wait").alias("max_micros"),
        )
    )


def compute_backlog_history(
    outbox: DataFrame,
    first_check: datetime,
    last_check: datetime,
    interval: timedelta = HOUR,
) -> DataFrame:
    """Compute each topic's backlog and the age of its oldest pending row at every check time.

    Rows pending over the same range of checks are aggregated before the range is exploded.
    """
    max_index = (last_check - first_check) // interval

    def ceil_check_index(time_col: str) -> Column:
        return ceil_div(
            micros_between(timestamp_literal(first_check), time_col),
            to_micros(interval),
        )

    start = greatest(ceil_check_index("created_at"), lit(0))
    end = least(ceil_check_index("published_at") - 1, lit(max_index))
    spans_check = start <= end
    pending_ranges = outbox.groupBy(
        "topic",
        when(spans_check, start).alias("since"),
        when(spans_check, end).alias("until"),
    ).agg(count("*").alias("backlog"), F.min("created_at").alias("oldest"))
    zero_fill = (
        outbox.select("topic")
        .distinct()
        .selectExpr("topic", "0 AS since", f"{max_index} AS until", "0 AS backlog")
    )
    checked_at = unix_micros(timestamp_literal(first_check)) + col("check") * to_micros(
        interval
    )
    return (
        pending_ranges.unionByName(zero_fill, allowMissingColumns=True)
        .withColumn("check", explode(sequence("since", "until")))
        .groupBy("topic", timestamp_micros(checked_at).alias("checked_at"))
        .agg(F.sum("backlog").alias("backlog"), F.min("oldest").alias("oldest"))
        .withColumn("lag_micros", micros_between("oldest", "checked_at"))
        .drop("oldest")
    )


def find_delivery_violations(
    payments: DataFrame, outbox: DataFrame, records: DataFrame
) -> DataFrame:
    """Find payments whose event was not queued, marked as published and delivered exactly once.

    Payloads are joined on their SHA-256 digest, so the payloads themselves are never shuffled.
    """
    outbox_counts = (
        _with_digest(_filter_received_events(outbox))
        .groupBy("digest", "payment_id")
        .agg(count("*").alias("outbox_rows"), count("published_at").alias("stamped"))
    )
    delivery_counts = (
        _with_digest(records.filter(col("topic") == Topic.RECEIVED))
        .groupBy("digest")
        .agg(count_distinct("record_id").alias("deliveries"))
    )
    count_cols = ["outbox_rows", "stamped", "deliveries"]
    counts_by_payment = (
        Groups.of(
            outbox_counts,
            ["digest"],
            like=_with_digest(_filter_received_events(outbox)),
        )
        .join(delivery_counts)
        .rows()
        .groupBy("payment_id")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    num_queued, num_published, num_delivered = map(col, count_cols)
    fault = first_matching_label(
        [
            ("NO_OUTBOX_ROW", num_queued == 0),
            ("MANY_OUTBOX_ROWS", num_queued > 1),
            ("PENDING", (num_published == 0) & (num_delivered == 0)),
            ("LOST", num_delivered == 0),
            ("UNSTAMPED", num_published == 0),
            ("REDELIVERED", num_delivered > 1),
        ]
    )
    return (
        payments.join(counts_by_payment, "payment_id", "left")
        .fillna(0, count_cols)
        .select(
            "payment_id", "account_id", fault.alias("fault"), num_queued, num_delivered
        )
        .dropna(subset="fault")
    )


def find_out_of_order_events(outbox: DataFrame, records: DataFrame) -> DataFrame:
    """Find outbox rows delivered to their topic after a later row with the same partition key."""
    join_keys = ["topic", "digest"]
    partition_keys = ["topic", "partition_key"]
    first_deliveries = (
        _with_digest(records)
        .groupBy(*join_keys)
        .agg(F.min("record_id").alias("record_id"))
    )
    queued = _with_digest(outbox).select(*join_keys, "partition_key", "outbox_id")
    delivered = (
        Groups.of(queued, join_keys)
        .join(first_deliveries, "inner")
        .rows()
        .select(
            "outbox_id",
            *partition_keys,
            "record_id",
            bitwise_not("outbox_id").alias("newest_first"),
        )
    )
    return (
        Groups.of(delivered, partition_keys, like=outbox)
        .ordered_by("newest_first")
        .with_scans(overtaken_at_record=running_min("record_id", inclusive=False))
        .rows()
        .filter(col("overtaken_at_record") < col("record_id"))
        .drop("newest_first")
    )


def _filter_received_events(outbox: DataFrame) -> DataFrame:
    received_events = outbox.filter(col("topic") == Topic.RECEIVED)
    return received_events.withColumnRenamed("aggregate_id", "payment_id")


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", unhex(sha2("payload", 256)))
