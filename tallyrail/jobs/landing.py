"""Ingest JSON files from the landing directory into a typed table."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, struct, when, xxhash64
from pyspark.sql.streaming import DataStreamReader

from tallyrail.plans.decoding import materialize_decoded
from tallyrail.plans.groups import first_per_key
from tallyrail.sources.store import Commit, Store
from tallyrail.sources.tables import QUARANTINED_LINES, SUBMISSIONS


def load_submission_files(store: Store, landing_path: str) -> None:
    """Load the JSON Lines files under ``landing_path``. See ``load_lines``."""
    with store.commit("load-submissions") as commit:
        load_lines(commit, read_landing_lines(store.spark.read, landing_path))


def read_landing_lines(
    reader: DataFrameReader | DataStreamReader, landing_path: str
) -> DataFrame:
    """Read the landing files as one row per ``line``, with its source ``file`` path."""
    raw_df = reader.text(landing_path, lineSep="\n", recursiveFileLookup=True)
    return raw_df.selectExpr("_metadata.file_path AS file", "value AS line")


def load_lines(commit: Commit, lines: DataFrame) -> None:
    """Append valid lines to the submissions table and quarantine malformed lines unchanged.

    A line is never partially loaded. It is malformed if it is not a single strict JSON object, has
    a field of the wrong type, or lacks ``seq`` or ``submitted_at``. Each ``seq`` is loaded once.
    """
    is_valid = (
        col("well_formed") & col("seq").isNotNull() & col("submitted_at").isNotNull()
    )
    columns = [
        *SUBMISSIONS.columns,
        xxhash64("line").alias("line_hash"),
        when(~is_valid, struct("file", "line")).alias("damaged"),
    ]
    parsed = materialize_decoded(lines, "line", SUBMISSIONS.columns, columns)
    new_submissions = commit.absent(SUBMISSIONS, parsed.filter(col("damaged").isNull()))
    commit.append(SUBMISSIONS, first_per_key(new_submissions, ["seq"], "line_hash"))
    malformed = parsed.dropna(subset="damaged").select("damaged.*")
    commit.append(QUARANTINED_LINES, commit.absent(QUARANTINED_LINES, malformed))
