"""Remove boilerplate lines that appear on many distinct sites, using only Spark SQL.

Each task builds one HyperLogLog sketch of sites per line hash and the aggregation merges them, so
even a line on every page costs only one small sketch per task. Estimates are used only when they
are far from the threshold. Borderline lines get an exact count of distinct sites.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyrail.functions.columns import with_columns_no_pushdown
from tallyrail.llm.staging import BROADCAST_VALUES, hint_build_side, staged
from tallyrail.llm.words import SPACE_CHARACTERS
from tallyrail.plans.groups import join_lookup
from tallyrail.sources.scratch import ScratchSpace

LEAST_SITES = 5
SKETCH_BITS = 10

# Count exactly if the estimate is within this many standard errors, plus one site, of the threshold.
_DOUBTFUL_ERRORS = 6


def strip_boilerplate(
    docs: DataFrame,
    least_sites: int = LEAST_SITES,
    site_col: str = "source",
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that appear on at least ``least_sites`` distinct sites from ``text``.

    Adds ``n_lines`` and ``n_removed``. Text is split on line feeds, and lines are compared by 64-bit
    hash after trimming whitespace. With ``keep_first``, each line is retained in the document with
    the lowest ``doc_id`` that contains it, so one copy of widely syndicated text is preserved.

    No rows are dropped, blank lines are never removed, and long texts are not truncated. Null text
    stays null and has zero lines. Null sites and duplicate rows do not add to a line's site count,
    but those rows are still cleaned. A row with a null id never counts as the first occurrence.
    Empty input returns an empty result. Other columns pass through, except that existing
    ``n_lines`` and ``n_removed`` columns are overwritten.
    """
    cleaned = _remove_boilerplate_lines(
        docs, least_sites, site_col, keep_first, sketch_bits
    )
    return _with_fields(cleaned, "text", "n_lines", "n_removed")


def drop_boilerplate(
    docs: DataFrame,
    least_sites: int = LEAST_SITES,
    site_col: str = "source",
    keep_first: bool = False,
) -> DataFrame:
    """Like ``strip_boilerplate``, but add no columns and drop rows left blank by the removal.

    Updates ``n_chars`` if that column exists.
    """
    cleaned = _remove_boilerplate_lines(
        docs, least_sites, site_col, keep_first, SKETCH_BITS
    )
    is_unchanged = col("n_removed") == 0
    retained = cleaned.filter(is_unchanged | (_trim_whitespace(col("text")) != ""))
    if "n_chars" not in docs.columns:
        return _with_fields(retained, "text")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    length = when(is_unchanged, col("row.n_chars")).otherwise(length)
    return _with_fields(retained.withColumn("n_chars", length), "text", "n_chars")


def find_boilerplate_lines(
    lines: DataFrame, least_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` on at least ``least_sites`` distinct sites, with its ``first_id``."""
    margin = least_sites * _DOUBTFUL_ERRORS * 1.04 / math.sqrt(2**sketch_bits) + 1
    site_counts = lines.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("estimate"),
        F.min("doc_id").alias("first_id"),
    )
    candidates = staged(site_counts.filter(col("estimate") >= least_sites - margin))
    is_certain = col("estimate") > least_sites + margin
    confirmed = (
        _find_line_occurrences(lines, candidates.filter(~is_certain).drop("estimate"))
        .groupBy("line", "first_id")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= least_sites)
    )
    return staged(
        candidates.filter(is_certain)
        .drop("estimate")
        .unionByName(confirmed.drop("sites"))
    )


def _remove_boilerplate_lines(
    docs: DataFrame, least_sites: int, site_col: str, keep_first: bool, sketch_bits: int
) -> DataFrame:
    """Return each input as a ``row`` struct with cleaned ``text``, ``n_lines`` and ``n_removed``."""
    if least_sites < 1:
        raise ValueError("least_sites must be positive")
    with ScratchSpace(docs.sparkSession):
        lines = staged(_hash_lines(docs, site_col))
        matches = _find_line_occurrences(
            lines, find_boilerplate_lines(lines, least_sites, sketch_bits)
        )
        if keep_first:
            matches = matches.filter("doc_id IS NULL OR doc_id <> first_id")
        removals = matches.groupBy("doc_id", "text_hash").agg(
            collect_set("place").alias("cut")
        )
        removals = staged(removals, lasting=True)

    n_values = removals.agg(F.sum(size("cut") + 2)).first()[0] or 0
    text = col("row.text")
    removed_positions = col("cut")
    parts = col("parts")
    same_id = col("row.doc_id").eqNullSafe(col("doc_id"))
    joined = docs.select(struct("*").alias("row")).join(
        hint_build_side(removals, n_values),
        same_id & (xxhash64(text) == col("text_hash")),
        "left",
    )
    retained_positions = array_except(
        sequence(lit(0), size(parts) - 1), removed_positions
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda pos: parts[pos]), "\n"
    )
    return with_columns_no_pushdown(
        joined.select("row", "cut", split(text, "\n").alias("parts")),
        text=when(removed_positions.isNull(), text).otherwise(cleaned_text),
        n_lines=coalesce(array_size(parts), lit(0)).cast("bigint"),
        n_removed=coalesce(array_size(removed_positions), lit(0)).cast("bigint"),
    )


def _hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Explode documents into one narrow row per non-blank line, with its position and hash."""
    hashed_docs = docs.select(
        "doc_id",
        "text",
        xxhash64("text").alias("text_hash"),
        when(col(site_col).isNotNull(), xxhash64(site_col)).alias("site"),
    )
    lines = hashed_docs.select(
        "*", posexplode(split("text", "\n")).alias("place", "content")
    )
    content = _trim_whitespace(col("content"))
    return lines.filter(content != "").select(
        "doc_id", "text_hash", "site", "place", xxhash64(content).alias("line")
    )


def _find_line_occurrences(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join ``lines`` to ``lookup``, broadcasting it if small and splitting hot keys otherwise."""
    if lookup.count() * len(lookup.columns) <= BROADCAST_VALUES:
        return lines.join(broadcast(lookup), "line")
    return join_lookup(lines, lookup, ["line"], "inner")


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(SPACE_CHARACTERS))


def _with_fields(df: DataFrame, *names: str) -> DataFrame:
    row = col("row")
    for name in names:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")
