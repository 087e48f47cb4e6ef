"""Strict JSON decoding and the matching encoding.

``from_json`` is too permissive for payment data: it accepts single quotes and trailing text, and
coerces numbers to strings. Payloads are therefore parsed into variants, which preserve each value's
JSON type. The variant parser rejects some valid JSON, so those few rows are split off, decoded by a
Python fallback parser, and unioned back. No other rows go through a Python worker.
"""

from collections.abc import Mapping
from functools import cache, reduce
from operator import and_

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    col,
    concat,
    forall,
    is_variant_null,
    isnotnull,
    lit,
    make_valid_utf8,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyrail.functions import json_members
from tallyrail.functions.columns import (
    ColumnOrName,
    column,
    with_columns_no_pushdown,
    is_true,
)
from tallyrail.functions.json_members import (
    extract_field_occurrences,
    extract_raw_values,
)
from tallyrail.functions.times import parse_rfc3339

cloudpickle.register_pickle_by_value(json_members)

STRING_MAP = "map<string,string>"

# Column in which ``with_json_fields_native`` returns rows that need the ``second_look`` fallback.
REJECTED_JSON_COLUMN = "_refused"

_Fields = tuple[tuple[str, str], ...]

_JSON_SPACE = " \t\n\r"

# Matches the ``schema_of_variant`` output for an object whose values are all strings or null.
_OBJECT_OF_STRINGS = (
    r"\AOBJECT<(?:(?:\w++|(?:`[^`]*+`)++): (?:STRING|VOID)(?:, )?+)*+>\z"
)

_TO_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "true",
}


def json_object(*fields: ColumnOrName) -> Column:
    """Serialize fields as a JSON object, omitting nulls. Timestamps are RFC 3339 with microseconds."""
    return to_json(struct(*fields), _TO_JSON_OPTIONS)


def is_json_null(text: ColumnOrName) -> Column:
    """Return whether the text is the JSON document ``null``."""
    return btrim(text, lit(_JSON_SPACE)) == "null"


def with_json_fields(
    df: DataFrame, text: ColumnOrName, fields: Mapping[str, str]
) -> DataFrame:
    """Add one column per field of the JSON object in ``text``, and a ``well_formed`` flag.

    ``fields`` maps names to ``string``, ``int``, ``bigint``, ``timestamp`` or ``STRING_MAP``. A
    column is null unless the text is exactly one object and the field has that type. The text is
    well formed if it is one object in which each of these fields is absent, null or of its type.
    For duplicate keys, every value is validated and the last non-null value is used. Other fields
    are ignored, and there is no limit on payload size or nesting depth.
    """
    text = column(text)
    parsed_df = with_columns_no_pushdown(df, _sealed=_parse_with_sentinel(text))
    is_rejected = _is_rejected_by_parser(text)
    accepted_df = _with_variant_fields(
        parsed_df.filter(~is_rejected), text, tuple(fields.items())
    )
    return accepted_df.unionByName(
        second_look(parsed_df.filter(is_rejected).drop("_sealed"), text, fields)
    )


def with_json_fields_native(
    df: DataFrame, text: ColumnOrName, fields: Mapping[str, str]
) -> DataFrame:
    """Run the JVM-only part of ``with_json_fields`` in a single pass.

    The result is final where ``REJECTED_JSON_COLUMN`` is null. Otherwise that column holds the
    original input row.
    """
    text = column(text)
    parsed_df = with_columns_no_pushdown(df, _sealed=_parse_with_sentinel(text))
    flagged_df = parsed_df.withColumn(
        REJECTED_JSON_COLUMN, when(_is_rejected_by_parser(text), struct(*df.columns))
    )
    return _with_variant_fields(flagged_df, text, tuple(fields.items()))


def second_look(
    rejected_df: DataFrame, text: ColumnOrName, fields: Mapping[str, str]
) -> DataFrame:
    """Run the Python fallback of ``with_json_fields`` on rows that Spark's parser rejected."""
    raw_types = {
        name: "string" if data_type == "timestamp" else data_type
        for name, data_type in fields.items()
    }
    field_types = tuple(fields.items())

    @arrow_udf(
        ", ".join(
            f"`{name}` array<{data_type}>" for name, data_type in raw_types.items()
        )
    )
    def extract_occurrences_udf(texts: pa.Array) -> pa.Array:
        return extract_field_occurrences(texts, dict(field_types))

    occurrences_df = with_columns_no_pushdown(
        rejected_df, _found=extract_occurrences_udf(text)
    )
    return with_columns_no_pushdown(
        occurrences_df, **_fields_from_occurrences(field_types)
    ).drop("_found")


def get_raw_field(text: Column, name: str) -> Column:
    """Return the verbatim JSON text of a field of the object in ``text``, or null."""

    @arrow_udf("string")
    def extract_raw_udf(texts: pa.Array) -> pa.Array:
        return extract_raw_values(texts, name)

    return extract_raw_udf(make_valid_utf8(text))


def _with_variant_fields(
    parsed_df: DataFrame, text: Column, fields: _Fields
) -> DataFrame:
    schema = "struct<" + ",".join(f"`{name}`:variant" for name, _ in fields) + ">"
    is_single_value = try_variant_get("_sealed", "$[1]", "bigint") == xxhash64(text)
    variant_struct = when(is_single_value, try_variant_get("_sealed", "$[0]", schema))
    typed_columns, well_formed = _fields_from_variants(fields)
    typed_df = with_columns_no_pushdown(
        with_columns_no_pushdown(parsed_df, _object=variant_struct), **typed_columns
    )
    return with_columns_no_pushdown(typed_df, well_formed=well_formed).drop(
        "_sealed", "_object"
    )


def _is_rejected_by_parser(text: Column) -> Column:
    """Return whether Spark failed to parse text that starts and ends like a non-empty object."""
    trimmed = btrim(text, lit(_JSON_SPACE))
    may_be_object = trimmed.endswith("}") & trimmed.rlike(rf'\A\{{[{_JSON_SPACE}]*+"')
    return col("_sealed").isNull() & is_true(may_be_object)


# Cached because every micro-batch needs these expressions, which take thousands of JVM calls to build.
@cache
def _fields_from_variants(fields: _Fields) -> tuple[dict[str, Column], Column]:
    """Build a typed column for each field of ``_object``, and the ``well_formed`` expression.

    The latter references the typed columns, so they must be added first.
    """
    variants = {name: col("_object")[name] for name, _ in fields}
    type_checks = [
        variant.isNull() | col(name).isNotNull() | is_variant_null(variant)
        for name, variant in variants.items()
    ]
    typed_columns = {
        name: _cast_variant(variants[name], data_type) for name, data_type in fields
    }
    return typed_columns, reduce(and_, type_checks, col("_object").isNotNull())


@cache
def _fields_from_occurrences(fields: _Fields) -> dict[str, Column]:
    """Build columns for the last value of each field in ``_found``, plus ``well_formed``."""
    occurrences = col("_found")
    values_by_field = {
        name: (
            transform(occurrences[name], parse_rfc3339)
            if data_type == "timestamp"
            else occurrences[name]
        )
        for name, data_type in fields
    }
    all_types_valid = reduce(
        and_, [forall(values, isnotnull) for values in values_by_field.values()]
    )
    last_values = {
        name: try_element_at(values, lit(-1))
        for name, values in values_by_field.items()
    }
    return last_values | {"well_formed": is_true(all_types_valid)}


def _parse_with_sentinel(text: Column) -> Column:
    """Parse ``[text, hash of text]``, using the hash as a sentinel to detect trailing content.

    Spark's parser stops after the first value and ignores the rest. The hash is the second
    element only if the text is exactly one JSON value.
    """
    sentinel = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))


def _has_json_type(value: Column, data_type: str) -> Column:
    actual_type = schema_of_variant(value)
    if data_type == STRING_MAP:
        return actual_type.rlike(_OBJECT_OF_STRINGS)
    return (
        actual_type
        == {"string": "STRING", "int": "BIGINT", "bigint": "BIGINT"}[data_type]
    )


def _cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to the given type, returning null if its JSON type does not match."""
    if data_type == "timestamp":
        return parse_rfc3339(value.try_cast("string"))
    return when(_has_json_type(value, data_type), value.try_cast(data_type))
