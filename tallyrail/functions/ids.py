"""Deterministic, content-based ids that are stable across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, length, lit, regexp_replace, sha2

from tallyrail.functions.columns import ColumnOrName, column

LOWER_CASE_UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def fingerprint(namespace: str, *parts: ColumnOrName) -> Column:
    """Return the SHA-256 hash of the namespace and the non-null parts.

    Each part is length-prefixed so that the boundaries between parts are unambiguous.
    """
    string_parts = [column(part).cast("string") for part in parts]
    prefixed_parts = [item for text in string_parts for item in (length(text), text)]
    return sha2(concat_ws(":", lit(namespace), *prefixed_parts), 256)


def stable_uuid(namespace: str, *parts: ColumnOrName) -> Column:
    """Return a name-based (version 8) UUID derived from the namespace and key parts."""
    uuid_groups_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(
        fingerprint(namespace, *parts), uuid_groups_pattern, "$1-$2-8$3-8$4-$5"
    )
