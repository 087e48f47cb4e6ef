"""Health metrics for feeds, topics and consumers."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nvl2,
    percentile_approx,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from tallyrail.functions.columns import is_true, map_of, map_lookup
from tallyrail.functions.money import exact_sum
from tallyrail.functions.text import payment_instrument, empty_to_null
from tallyrail.functions.times import (
    DAY,
    floor_time,
    timestamp_literal,
    to_micros,
    micros_between,
    utc_day,
)
from tallyrail.model import TOPIC_RETENTION_DAYS
from tallyrail.operators import events, ledger
from tallyrail.plans.groups import join_lookup
from tallyrail.sources.scratch import checkpoint_dataframe, held

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14
_HASH_BUCKETS = 2**14


def detect_event_drift(screened_events: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row for each field in which a valid event differs from the booked payment."""
    column_by_fault = {
        "ACCOUNT": "account_id",
        "AMOUNT": "amount_minor",
        "CURRENCY": "currency",
    }
    fields = struct(*column_by_fault.values())
    valid_events = screened_events.filter(events.is_valid()).select(
        "record_id", "payment_id", fields.alias("event")
    )
    booked = payments.select("payment_id", fields.alias("booked"))

    def build_mismatch(fault: str, event_value: Column, booked_value: Column) -> Column:
        return struct(
            lit(fault).alias("fault"),
            event_value.cast("string").alias("event_value"),
            booked_value.cast("string").alias("booked_value"),
        )

    null = lit(None)
    mismatches = [
        when(col("booked").isNull(), build_mismatch("UNKNOWN_PAYMENT", null, null))
    ]
    for fault, name in column_by_fault.items():
        actual = col("event")[name]
        expected = col("booked")[name]
        mismatches.append(
            when(actual != expected, build_mismatch(fault, actual, expected))
        )
    return (
        join_lookup(held(valid_events), booked, ["payment_id"])
        .select("record_id", "payment_id", inline(array_compact(array(*mismatches))))
        .select("record_id", "fault", "payment_id", "event_value", "booked_value")
        .distinct()
    )


def compute_consumer_lag(screened_events: DataFrame, entries: DataFrame) -> DataFrame:
    """Summarize payments not yet posted to the ledger, per partition of the received topic."""
    postable_id = when(ledger.is_postable(), col("payment_id")).alias("payment_id")
    records = screened_events.select(
        "partition_no", "record_id", "appended_at", postable_id
    )
    records = checkpoint_dataframe(records.distinct())
    delivery_stats = records.groupBy("partition_no").agg(
        count("*").alias("delivered"), F.max("record_id").alias("last_record_id")
    )
    posted_ids = entries.select("payment_id").distinct()
    backlog = (
        join_lookup(
            records.dropna(subset="payment_id"), posted_ids, ["payment_id"], "left_anti"
        )
        .groupBy("partition_no")
        .agg(
            count_distinct("payment_id").alias("waiting_payments"),
            F.min("record_id").alias("first_waiting_record"),
            F.min("appended_at").alias("waiting_since"),
        )
    )
    return delivery_stats.join(backlog, "partition_no", "left").fillna(
        0, "waiting_payments"
    )


def compute_consumer_progress(receipts: DataFrame) -> DataFrame:
    """Return the last record id and outcome counts for each consumer group and partition."""
    is_handled = col("error").isNull()
    return receipts.groupBy("consumer_group", "partition_no").agg(
        count("*").alias("seen"),
        count_if(is_handled).alias("handled"),
        count("error").alias("dead"),
        count_distinct(when(is_handled, col("payment_id"))).alias("payments_handled"),
        F.max("record_id").alias("last_record_id"),
    )


def compute_sliding_volume(
    payments: DataFrame, length: timedelta, step: timedelta
) -> DataFrame:
    """Count and sum payments per currency in windows of ``length`` that slide by ``step``.

    Payments are pre-aggregated per step, so only those aggregates are exploded across windows.
    Totals keep the wide type returned by ``exact_sum``.
    """
    if length % step:
        raise ValueError("a window must be a whole number of steps long")
    step_totals = payments.groupBy(
        "currency", floor_time("created_at", step).alias("step_start")
    ).agg(count("*").alias("txn_count"), exact_sum("amount_minor").alias("total_minor"))
    last_start = unix_micros("step_start")
    starts = sequence(
        last_start - to_micros(length - step),
        last_start,
        lit(to_micros(step)).cast("bigint"),
    )
    return (
        step_totals.withColumn("start", explode(starts))
        .groupBy(timestamp_micros("start").alias("window_start"), "currency")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("total_minor").alias("total_minor"),
        )
    )


def is_expired(
    as_of: datetime, retention_days: Mapping[str, int] = TOPIC_RETENTION_DAYS
) -> Column:
    """Return whether a record exceeds its topic's retention. Unlisted topics never expire."""
    age = micros_between("appended_at", timestamp_literal(as_of))
    return is_true(age > map_lookup("topic", retention_days) * to_micros(DAY))


def build_retention_report(retained: DataFrame, expired: DataFrame) -> DataFrame:
    """Report retained and expired counts and the earliest retained record per topic partition."""
    columns = ["topic", "partition_no", "record_id", "appended_at"]
    records = retained.select(*columns, lit(True).alias("is_kept")).unionByName(
        expired.select(*columns, lit(False).alias("is_kept")).distinct()
    )
    is_retained = col("is_kept")
    return records.groupBy("topic", "partition_no").agg(
        count_if(is_retained).alias("kept"),
        count_if(~is_retained).alias("expired"),
        F.min(when(is_retained, col("record_id"))).alias("first_kept_record"),
        F.min(when(is_retained, col("appended_at"))).alias("oldest_kept_at"),
    )


def estimate_capture_latency(
    payments: DataFrame, entries: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate booking-to-posting latency percentiles, with rank error at most 1/``accuracy``."""
    postings = entries.groupBy("payment_id").agg(F.min("created_at").alias("posted_at"))
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        micros_between("created_at", "posted_at"),
        [p / 100 for p in percentiles],
        accuracy,
    )
    return (
        payments.join(postings, "payment_id")
        .groupBy("source", utc_day("created_at").alias("day"))
        .agg(
            count("*").alias("posted"),
            *[estimates[i].alias(f"p{p}_micros") for i, p in enumerate(percentiles)],
        )
    )


def estimate_active_accounts(payments: DataFrame) -> DataFrame:
    """Estimate distinct accounts and instruments per rail, by day and trailing week.

    Only one fixed-size HLL sketch per rail and day is shuffled; weekly estimates merge seven.
    """
    dimensions = {
        "accounts": empty_to_null("account_id"),
        "instruments": payment_instrument(),
    }
    daily_sketches = payments.groupBy("source", utc_day("created_at").alias("day")).agg(
        count("*").alias("payment_count"),
        *[
            hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in dimensions.items()
        ],
    )
    trailing_week = (
        Window.partitionBy("source").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "source",
        "day",
        "payment_count",
        *[hll_sketch_estimate(name).alias(f"{name}_day") for name in dimensions],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(trailing_week)).alias(
                f"{name}_week"
            )
            for name in dimensions
        ],
    )


def find_heavy_hitters(submissions: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Find accounts and idempotency keys that appear in at least 1/``one_in_n`` of a day's rows.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter can only be in a
    heavy bucket, so the second pass counts only values in those and never shuffles the long tail.
    """
    keys = map_of(
        {
            "ACCOUNT": empty_to_null("account_id"),
            "IDEMPOTENCY_KEY": empty_to_null("idempotency_key"),
        }
    )
    occurrences = submissions.select(
        utc_day("submitted_at").alias("day"),
        explode(keys).alias("key_kind", "key_value"),
    ).withColumn("bucket", pmod(xxhash64("key_value"), lit(_HASH_BUCKETS)))
    bucket_keys = ["day", "key_kind", "bucket"]
    is_heavy = col("count") * one_in_n >= col("day_total")
    heavy_buckets = (
        occurrences.groupBy(*bucket_keys)
        .count()
        .withColumn(
            "day_total", F.sum("count").over(Window.partitionBy("day", "key_kind"))
        )
        .filter(is_heavy)
        .drop("count")
    )
    return (
        occurrences.dropna(subset="key_value")
        .join(held(heavy_buckets), bucket_keys)
        .groupBy("day", "key_kind", "key_value", "day_total")
        .count()
        .filter(is_heavy)
        .selectExpr("day", "key_kind", "key_value", "count AS estimate", "day_total")
    )


def find_out_of_order_receipts(
    new_receipts: DataFrame, prior_receipts: DataFrame
) -> DataFrame:
    """Find new receipts whose key or payment had a higher record id in a previous run.

    ``after_record_id`` is the highest such id. Replays are excluded.
    """

    def explode_keys(receipts: DataFrame) -> DataFrame:
        payment_hash = nvl2(
            "payment_id", xxhash64(lit("payment"), "payment_id"), lit(None)
        )
        key = explode(array_compact(array("key_hash", payment_hash))).alias("subject")
        return receipts.filter(col("key_hash").isNotNull()).select("record_id", key)

    max_ids = (
        explode_keys(prior_receipts)
        .groupBy("subject")
        .agg(F.max("record_id").alias("reached"))
    )
    late = join_lookup(
        explode_keys(new_receipts), max_ids, ["subject"], "inner"
    ).filter("record_id < reached")
    return late.groupBy("record_id").agg(F.max("reached").alias("after_record_id"))
