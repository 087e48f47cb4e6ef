"""Normalize each rail's submissions into canonical payments.

A submission is treated as a *raw map* of strings: its columns, overridden by its metadata. The
normalizer registered for its rail and schema version maps raw entries to canonical fields.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    map_filter,
    map_zip_with,
    when,
)

from tallyrail.functions.columns import (
    with_columns_no_pushdown,
    first_matching_label,
    is_true,
    map_of,
)
from tallyrail.functions.json import STRING_MAP
from tallyrail.functions.money import amount_error_reason, format_amount, parse_amount
from tallyrail.functions.text import entry, null_to_empty, strip_whitespace
from tallyrail.model import RAILS, State

TEXT_FIELDS = ("idempotency_key", "external_txn_id", "account_id", "currency")
CANONICAL_FIELDS = (*TEXT_FIELDS, "source", "amount_minor")

# A normalizer takes a function that looks up a raw entry by name. It returns string columns for any
# of TEXT_FIELDS and "amount" that its rail does not store under the canonical name.
RawEntryGetter = Callable[[str], Column]
Normalizer = Callable[[RawEntryGetter], Mapping[str, Column]]
NormalizerRegistry = Mapping[tuple[str, int], Normalizer]


def make_normalizer(**field_mapping: str) -> Normalizer:
    """Create a normalizer from a mapping of canonical field names to raw entry names."""
    return lambda get_raw: {
        field: get_raw(name) for field, name in field_mapping.items()
    }


NORMALIZERS: NormalizerRegistry = {
    ("CARD", 1): make_normalizer(),
    ("UPI", 1): make_normalizer(external_txn_id="upi_trx_id"),
}


def build_raw_map(prefer_metadata: bool = True) -> Column:
    """Build a submission's raw map, treating null entries as absent."""
    column_map = map_of(_entries_from_columns())
    metadata = coalesce("metadata", create_map().cast(STRING_MAP))
    primary, fallback = (
        (metadata, column_map) if prefer_metadata else (column_map, metadata)
    )
    merged = map_zip_with(
        primary, fallback, lambda _, first, second: coalesce(first, second)
    )
    return map_filter(merged, lambda _, value: value.isNotNull())


def drop_map_keys(map_col: Column, keys: Sequence[str]) -> Column:
    """Remove the given keys from a map by exact match. A null map stays null."""
    return map_filter(map_col, lambda key, _: ~key.isin(*keys)) if keys else map_col


def flatten(submissions: DataFrame) -> DataFrame:
    """Explode each submission's raw map into one row per entry, flagging those from metadata."""
    entries = explode(build_raw_map()).alias("entry_name", "entry_value")
    from_metadata = col("metadata")[col("entry_name")].isNotNull()
    return (
        submissions.select("seq", "metadata", entries)
        .withColumn("from_metadata", from_metadata)
        .drop("metadata")
    )


def route(
    submissions: DataFrame,
    registry: NormalizerRegistry = NORMALIZERS,
    prefer_metadata: bool = True,
) -> DataFrame:
    """Apply each submission's normalizer in a single pass.

    Adds ``route`` and replaces the text fields. ``amount_text`` is set when a text amount overrides
    ``amount_minor``. A submission with no normalizer gets a ``reason`` and null fields.
    """
    column_entries = _entries_from_columns()

    def get_raw(name: str) -> Column:
        if name not in column_entries:
            return entry(name)
        candidates = [entry(name), column_entries[name]]
        return coalesce(*(candidates if prefer_metadata else reversed(candidates)))

    source = col("source")
    version = col("schema_version")
    routes = {key: "{}:{}".format(*key) for key in registry}
    routed = submissions.withColumn(
        "route",
        first_matching_label(
            (routes[key], (source == key[0]) & (version == key[1])) for key in registry
        ),
    )
    overrides = {
        routes[key]: normalizer(get_raw) for key, normalizer in registry.items()
    }
    use_amount_text = lit(prefer_metadata) | col("amount_minor").isNull()

    def normalize_field(field: str, default: Column) -> Column:
        value = when(col("route").isNull(), None)
        for name, fields in overrides.items():
            if field in fields:
                value = value.when(col("route") == name, null_to_empty(fields[field]))
        return value.otherwise(default)

    known_rails = sorted({*RAILS, *(rail for rail, _ in registry)})
    reason = first_matching_label(
        [
            ("UNSUPPORTED_SOURCE", ~is_true(source.isin(known_rails))),
            ("NO_NORMALIZER", col("route").isNull()),
        ]
    )
    return routed.withColumns(
        {
            **{field: normalize_field(field, get_raw(field)) for field in TEXT_FIELDS},
            "amount_text": normalize_field(
                "amount", when(use_amount_text, entry("amount"))
            ),
            "reason": reason,
        }
    )


def convert_amounts(df: DataFrame, default_amount: Column | None = None) -> DataFrame:
    """Parse ``amount_text`` exactly into ``amount_minor``, setting ``reason`` on failure.

    Rows with a null ``amount_text`` use ``default_amount``.
    """
    text = strip_whitespace("amount_text")
    amount = when(col("amount_text").isNull(), default_amount).otherwise(
        parse_amount(text)
    )
    converted = with_columns_no_pushdown(df, amount_minor=amount)
    return converted.withColumn(
        "reason", when(col("amount_minor").isNull(), amount_error_reason(text))
    )


def normalize(
    submissions: DataFrame,
    registry: NormalizerRegistry = NORMALIZERS,
    prefer_metadata: bool = True,
) -> DataFrame:
    """Populate each submission's canonical fields. Failures get a ``reason`` and null fields."""
    routed = route(submissions, registry, prefer_metadata)
    amounts = convert_amounts(
        routed.withColumnRenamed("reason", "_unrouted"), col("amount_minor")
    )
    converted = with_columns_no_pushdown(
        amounts, reason=coalesce("_unrouted", "reason")
    )
    is_valid = col("reason").isNull()
    fields = {name: when(is_valid, col(name)) for name in CANONICAL_FIELDS}
    return converted.withColumns(fields).drop("_unrouted", "route", "amount_text")


def _entries_from_columns() -> dict[str, Column]:
    return {
        **{field: null_to_empty(field) for field in TEXT_FIELDS},
        "state": lit(State.RECEIVED),
        "amount": format_amount("amount_minor"),
    }
