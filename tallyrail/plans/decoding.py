"""Decode JSON into a table without scanning or parsing the full input twice.

Routing only rejected records to the Python fallback parser creates two plan branches, and Spark
recomputes and reparses the input for each. A job that already materializes the decoded rows can
avoid this: the few rejected rows are stored unchanged in the same table, and only those are read
back for the fallback parser.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyrail.functions.columns import ColumnOrName
from tallyrail.functions.json import (
    REJECTED_JSON_COLUMN,
    with_json_fields_native,
    second_look,
)
from tallyrail.sources.scratch import held

Transform = Callable[[DataFrame], DataFrame]


def materialize_decoded(
    rows: DataFrame,
    text: str,
    fields: Mapping[str, str],
    columns: Sequence[ColumnOrName],
    transform: Transform = lambda df: df,
    materialize: Transform = held,
) -> DataFrame:
    """Parse the JSON column ``text``, apply ``transform`` and materialize the selected columns.

    Equivalent to ``materialize(transform(with_json_fields(rows, text, fields)).select(*columns))``.
    ``transform`` may add or replace columns but must operate row by row. No Python worker is
    needed if the native parser rejects nothing.
    """
    decoded = materialize(
        transform(with_json_fields_native(rows, text, fields)).select(
            *columns, REJECTED_JSON_COLUMN
        )
    )
    rejected = decoded.filter(col(REJECTED_JSON_COLUMN).isNotNull()).select(
        f"{REJECTED_JSON_COLUMN}.*"
    )
    if rejected.isEmpty():
        return decoded.drop(REJECTED_JSON_COLUMN)
    reparsed = materialize(
        transform(second_look(rejected, text, fields)).select(*columns)
    )
    return (
        decoded.filter(col(REJECTED_JSON_COLUMN).isNull())
        .drop(REJECTED_JSON_COLUMN)
        .unionByName(reparsed)
    )
