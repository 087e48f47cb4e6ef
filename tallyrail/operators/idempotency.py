"""Idempotency keys: derivation, TTL-based claims and key reuse detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyrail.functions.columns import with_columns_no_pushdown, floor_div
from tallyrail.functions.text import is_non_empty, null_to_empty
from tallyrail.functions.times import to_micros
from tallyrail.plans.groups import Groups, join_lookup
from tallyrail.plans.hot_keys import find_hot_keys
from tallyrail.plans.scans import last_non_null
from tallyrail.plans.spacing import select_greedily, select_spaced_timestamps
from tallyrail.sources.scratch import held

KEY_COLUMN = "idempotency_key"
KEY_TTL = timedelta(seconds=300)

_MICROS_PER_SECOND = 1_000_000


def content_columns() -> list[Column]:
    """Return the columns that identify a payment for deduplication, in hashing order."""
    return [
        null_to_empty("source").alias("source"),
        null_to_empty("external_txn_id").alias("external_txn_id"),
        null_to_empty("account_id").alias("account_id"),
        col("amount_minor"),
        null_to_empty("currency").alias("currency"),
    ]


def assign_keys(normalized: DataFrame) -> DataFrame:
    """Replace empty client keys with a content hash and flag those rows as ``derived``."""
    derived_key = concat(lit("derived:"), sha2(concat_ws("|", *content_columns()), 256))
    is_key_empty = col(KEY_COLUMN) == ""
    key = when(is_key_empty, derived_key).otherwise(col(KEY_COLUMN))
    return with_columns_no_pushdown(
        normalized, idempotency_key=key, derived=is_key_empty
    )


def claim_keys(submissions: DataFrame, ttl: timedelta = KEY_TTL) -> DataFrame:
    """Match each keyed submission to the claim that was active on its key at submission time.

    The first submission claims the key. Later ones are duplicates until the claim expires after
    ``ttl``, when the next submission reclaims the key. Duplicates never refresh the TTL.
    """
    ttl_micros = lit(_to_positive_micros(ttl)).cast("bigint")
    regular_arrivals, hot_arrivals = _split_hot_keys(submissions)
    resolved = _resolve_claims_by_fold(regular_arrivals, ttl_micros)
    if hot_arrivals is not None:
        resolved = resolved.unionByName(
            _resolve_claims_by_lookup(hot_arrivals, ttl_micros)
        )
    return resolved.select(
        "seq",
        KEY_COLUMN,
        (col("claim.seq") == col("seq")).alias("claimed"),
        col("claim.seq").alias("winner_seq"),
        timestamp_micros("claim.at").alias("claimed_at"),
    )


def sweep_key_ttls(submissions: DataFrame, ttl_seconds: Sequence[int]) -> DataFrame:
    """Count the claims, duplicates and reclaims for each candidate key TTL."""
    for seconds in ttl_seconds:
        _to_positive_micros(timedelta(seconds=seconds))
    ttls = explode(lit(sorted(set(ttl_seconds)))).alias("ttl_seconds")
    ttl_micros = col("ttl_seconds").cast("bigint") * _MICROS_PER_SECOND
    regular_arrivals, hot_arrivals = _split_hot_keys(submissions)
    key_counts = (
        _collect_arrivals(regular_arrivals)
        .select("arrivals", ttls)
        .withColumns(
            {"sent": size("arrivals"), "claims": size(_select_claims(ttl_micros))}
        )
        .drop("arrivals")
    )
    if hot_arrivals is not None:
        timestamp_counts = held(hot_arrivals.groupBy(KEY_COLUMN, "at").count())
        claim_times = select_spaced_timestamps(
            timestamp_counts.select(KEY_COLUMN, "at", ttls),
            [KEY_COLUMN, "ttl_seconds"],
            ttl_micros,
        )
        claims = claim_times.groupBy(KEY_COLUMN, "ttl_seconds").agg(
            count("*").alias("claims")
        )
        submission_counts = timestamp_counts.groupBy(KEY_COLUMN).agg(
            F.sum("count").alias("sent")
        )
        key_counts = key_counts.unionByName(
            claims.join(submission_counts, KEY_COLUMN).drop(KEY_COLUMN)
        )
    zero = lit(0)
    default_counts = submissions.sparkSession.range(0, 1, 1, 1).select(
        ttls, zero.alias("sent"), zero.alias("claims")
    )
    claims = col("claims")
    return (
        key_counts.unionByName(default_counts)
        .groupBy("ttl_seconds")
        .agg(
            F.sum(claims).alias("claims"),
            F.sum(col("sent") - claims).alias("duplicates"),
            F.sum(greatest(claims - 1, zero)).alias("reclaims"),
            count_if(claims > 1).alias("keys_reclaimed"),
        )
    )


def find_reused_keys(submissions: DataFrame) -> DataFrame:
    """Find keys reused with different content, where deduplication would drop a real payment."""
    variants = (
        submissions.filter(is_non_empty(KEY_COLUMN))
        .groupBy(KEY_COLUMN, *content_columns())
        .agg(
            count("*").alias("sent"),
            F.min("submitted_at").alias("first_at"),
            F.max("submitted_at").alias("last_at"),
        )
    )
    return (
        variants.groupBy(KEY_COLUMN)
        .agg(
            F.sum("sent").alias("sent"),
            count("*").alias("variants"),
            count_distinct("account_id").alias("account_count"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .filter(col("variants") > 1)
    )


def _to_positive_micros(ttl: timedelta) -> int:
    if ttl <= timedelta(0):
        raise ValueError(f"a key lifetime must be positive, not {ttl}")
    return to_micros(ttl)


def _split_hot_keys(submissions: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split keyed submissions into regular keys and hot keys whose rows may not fit in an array."""
    arrivals = submissions.filter(is_non_empty(KEY_COLUMN)).select(
        KEY_COLUMN, unix_micros("submitted_at").alias("at"), "seq"
    )
    hot_keys = find_hot_keys(arrivals, [KEY_COLUMN], for_memory=True)
    if not hot_keys.is_complete:
        return arrivals.limit(0), arrivals
    groups = Groups.split(arrivals, hot_keys)
    return groups.ordinary, groups.hot


def _collect_arrivals(arrivals: DataFrame) -> DataFrame:
    sorted_arrivals = sort_array(collect_list(struct("at", "seq")))
    return (
        arrivals.repartition(KEY_COLUMN)
        .groupBy(KEY_COLUMN)
        .agg(sorted_arrivals.alias("arrivals"))
    )


def _select_claims(ttl_micros: Column) -> Column:
    return select_greedily("arrivals", lambda claim: claim["at"] + ttl_micros)


def _resolve_claims_by_fold(arrivals: DataFrame, ttl_micros: Column) -> DataFrame:
    """Interleave each key's claims with its arrivals and forward-fill the active claim."""
    timeline = (
        _collect_arrivals(arrivals)
        .select(KEY_COLUMN, posexplode(array("arrivals", _select_claims(ttl_micros))))
        .select(KEY_COLUMN, (col("pos") == 1).alias("is_claim"), inline("col"))
    )
    is_claim = col("is_claim")
    active_claim = last_non_null(when(is_claim, struct("at", "seq")))
    claims_first_window = Window.partitionBy(KEY_COLUMN).orderBy("at", ~is_claim)
    resolved = timeline.withColumn("claim", active_claim.over(claims_first_window))
    return resolved.filter(~is_claim).drop("is_claim")


def _resolve_claims_by_lookup(arrivals: DataFrame, ttl_micros: Column) -> DataFrame:
    """Resolve each arrival's active claim with a lookup join that scales to hot keys of any size.

    Time is split into buckets one TTL wide. Each bucket has at most one claim per key, and an
    arrival's claim is in either its own bucket or the previous one.
    """
    deduplicated = held(
        arrivals.groupBy(KEY_COLUMN, "at").agg(F.min("seq").alias("seq"))
    )
    claim_times = held(
        select_spaced_timestamps(
            deduplicated.select(KEY_COLUMN, "at"), [KEY_COLUMN], ttl_micros
        )
    )
    bucket = floor_div(col("at"), ttl_micros)
    claim = struct("at", "seq")
    candidate_claims = (
        deduplicated.join(claim_times, [KEY_COLUMN, "at"], "left_semi")
        .withColumn("cell", explode(array(bucket, bucket + 1)))
        .groupBy(KEY_COLUMN, "cell")
        .agg(F.min(claim).alias("earlier"), F.max(claim).alias("later"))
    )
    active_claim = when(col("later.at") <= col("at"), col("later")).otherwise(
        col("earlier")
    )
    joined = join_lookup(
        arrivals.withColumn("cell", bucket),
        held(candidate_claims),
        [KEY_COLUMN, "cell"],
    )
    return joined.select(*arrivals.columns, active_claim.alias("claim"))
