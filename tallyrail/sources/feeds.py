"""Batch and streaming Parquet readers that apply a table's declared schema."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.sources.tables import Table


def read_feed(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read Parquet with the table's schema, or return an empty DataFrame if no paths are given."""
    if not paths:
        null_cols = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
        ]
        return spark.sql(f"SELECT {', '.join(null_cols)} LIMIT 0")
    return (
        spark.read.schema(table.schema)
        .option("recursiveFileLookup", "true")
        .parquet(*paths)
    )


def stream_feed(
    spark: SparkSession, table: Table, path: str, step_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path``, including those that already exist.

    With ``step_bytes``, each micro-batch reads the oldest files up to that size (at least one).
    A backlog is then processed incrementally, so file modification times should follow event order.
    Without it, each micro-batch reads all available files and their order does not matter.
    """
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", "true")
    if step_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", step_bytes).option(
            "maxCachedFiles", 0
        )
    return reader.parquet(path)
