"""Read and write Parquet directories that are bucketed and sorted by a table's key.

Spark stores bucketing metadata in its catalog, so directories are temporarily registered under a
random table name. The table is external, so dropping it does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyrail.sources.feeds import read_feed
from tallyrail.sources.scratch import ScratchSpace
from tallyrail.sources.tables import Table


def write_bucketed(table: Table, df: DataFrame, path: str, buckets: int) -> None:
    """Write the DataFrame to a new directory as one sorted file per bucket."""
    writer = df.repartition(buckets, *table.key).write.bucketBy(buckets, *table.key)
    with _temp_table_name(df.sparkSession) as name:
        writer.sortBy(*table.key).saveAsTable(name, "parquet", path=path)


@contextmanager
def read_bucketed(
    spark: SparkSession, table: Table, paths: Sequence[str], buckets: int
) -> Iterator[DataFrame]:
    """Read bucketed directories as one table. Actions must complete inside the ``with`` block."""
    if not paths:
        yield read_feed(spark, table)
        return
    key_cols = ", ".join(table.key)
    partition_specs = [
        f"PARTITION (folder = {n}) LOCATION {_quote_sql_string(path)}"
        for n, path in enumerate(paths)
    ]
    with ScratchSpace(spark) as scratch, _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({table.schema}, folder int) USING parquet "
            f"PARTITIONED BY (folder) CLUSTERED BY ({key_cols}) SORTED BY ({key_cols}) "
            f"INTO {buckets} BUCKETS LOCATION {_quote_sql_string(scratch.folder.qualified)}"
        )
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_specs)}")
        yield spark.table(name).drop("folder")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tallyrail_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
