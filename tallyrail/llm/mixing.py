"""Mix sources to target weights using balanced sampling.

A source with target ``t`` and size ``s`` samples each document at rate ``t / s``. The integer part
is a guaranteed number of copies; the fractional part is an inclusion probability resolved by the
cube method. Each source is partitioned into bounded-size cells that run the flight phase in
parallel. Each cell passes at most two unresolved documents to the next level, until one small cell
per source remains for the landing phase.
"""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tallyrail.llm import cube
from tallyrail.llm.staging import hint_build_side, staged
from tallyrail.llm.tasks import ship_library
from tallyrail.llm.words import word_count
from tallyrail.plans.groups import join_lookup, with_row_number
from tallyrail.sources.scratch import ScratchSpace

CELL_SIZE = 512

Weights = DataFrame | Mapping[str | None, float]


def cyclic_weights(docs: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    pattern_idx = ((col("place") - 1) % len(pattern)).cast("int")
    weight = array(*[lit(float(value)) for value in pattern])[pattern_idx]
    ranked = with_row_number(sources, "place", "is_null", "source")
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    most_repeats: int = 1,
    seed: int = 0,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Build a sampling plan with one row per document.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are word counts. A budget of ``total_share`` of all words is allocated by ``weights``, a
    mapping or a DataFrame of ``source`` and ``weight``. Each target is capped at ``most_repeats``
    times the source's size, and the excess is redistributed to the other sources. Each source's
    sampled word count is within half a document of its target, and its document count is within
    two of the expected value. The sample is deterministic for the same rows and seed.

    Null text has size 0, and a null source is treated as a regular source. Sources with no words or
    no weight contribute nothing. Ties in size are broken by id. Rows with the same id, including
    null, count as one document with their combined size and minimum source. Empty input returns an
    empty result. Other columns are ignored.
    """
    if total_share < 0 or most_repeats < 1 or cell_size < 4:
        raise ValueError(
            "total_share, most_repeats and cell_size must be at least 0, 1 and 4"
        )
    spark = docs.sparkSession
    ship_library(spark)
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = spark.createDataFrame(weight_rows, "source string, weight double")
    with ScratchSpace(spark):
        doc_sizes = docs.groupBy("doc_id").agg(
            F.min("source").alias("source"),
            F.sum(word_count(col("text"))).alias("size"),
        )
        units = staged(_with_stratum_key(doc_sizes))
        strata = staged(
            _compute_stratum_targets(units, weights, total_share, most_repeats)
        )
        units_with_rates = staged(join_lookup(units, strata, ["stratum"]))
        max_docs = strata.agg(F.max("documents")).first()[0] or 0
        sampled = _draw_balanced_sample(
            units_with_rates, -(-max_docs // cell_size), cell_size, seed
        )
        copies = (floor("rate") + col("chance")).cast("int").alias("copies")
        plan = sampled.select(
            "doc_id", "source", "size", "source_size", "target", copies
        )
        return staged(plan, lasting=True)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` count in ``plan``, preserving all columns."""
    selected = hint_build_side(plan.filter("copies > 0").select("doc_id", "copies"))
    rows = docs.select(struct("*").alias("row"))
    joined = rows.join(selected, col("row.doc_id").eqNullSafe(col("doc_id")))
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _with_stratum_key(df: DataFrame) -> DataFrame:
    """Add ``stratum``, a non-null join key that uniquely identifies each source."""
    prefixed_source = concat(lit("="), col("source").cast("string"))
    return df.withColumn("stratum", coalesce(prefixed_source, lit("")))


def _compute_stratum_targets(
    units: DataFrame, weights: DataFrame, total_share: float, most_repeats: int
) -> DataFrame:
    """Compute each stratum's ``target`` and sampling ``rate`` by water-filling.

    The words allocated per unit of weight increase until no further stratum reaches its cap.
    """
    sizes = units.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    max_weights = (
        _with_stratum_key(weights)
        .groupBy("stratum")
        .agg(F.max("weight").alias("weight"))
    )
    strata = staged(sizes.join(max_weights, "stratum", "left"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = (col("source_size") * most_repeats).cast("double")
    budget = total_share * (strata.agg(F.sum("source_size")).first()[0] or 0)

    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        capped_words, uncapped_weight = strata.agg(
            F.sum(when(is_capped, cap).otherwise(0.0)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = (budget - capped_words) / uncapped_weight
    target = least(cap, weight * words_per_weight)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return strata.withColumns({"target": target, "rate": rate}).drop("weight")


def _draw_balanced_sample(
    units: DataFrame, max_cells: int, cell_size: int, seed: int
) -> DataFrame:
    """Resolve each unit's ``chance`` to 1 for an extra copy beyond ``floor(rate)``, or else 0."""
    cell_id = pmod(xxhash64("doc_id", lit(seed)), ceil(col("documents") / cell_size))
    pending = units.withColumns(
        {"cell": cell_id, "chance": col("rate") - floor("rate")}
    )
    is_fractional = expr("chance > 0 AND chance < 1")
    fan_in = cell_size // 2
    resolved = []

    def sample_level(run_landing: bool) -> DataFrame:
        level_seed = f"{seed}/{len(resolved)}"

        def sample_group(key: tuple, cell: pa.Table) -> pa.Table:
            return _sample_cell(f"{level_seed}/{key[1]}/{key[0]}", cell, run_landing)

        return pending.groupBy("stratum", "cell").applyInArrow(
            sample_group, pending.schema
        )

    while max_cells > 1:
        sampled = staged(sample_level(run_landing=False))
        resolved.append(sampled.filter(~is_fractional))
        pending = sampled.filter(is_fractional).withColumn(
            "cell", expr(f"cell DIV {fan_in}")
        )
        max_cells = -(-max_cells // fan_in)
    return reduce(DataFrame.unionByName, resolved, sample_level(run_landing=True))


def _sample_cell(seed: str, cell: pa.Table, run_landing: bool) -> pa.Table:
    rng = np.random.default_rng(xxh3_64_intdigest(seed.encode()))
    cell = cell.sort_by([("size", "descending"), ("doc_id", "ascending")])
    sizes = cell["size"].to_numpy().astype(float)
    probs = cube.run_flight_phase(cell["chance"].to_numpy(), sizes, rng)
    if run_landing:
        probs = cube.run_landing_phase(probs, sizes, rng)
    return cell.set_column(
        cell.schema.get_field_index("chance"), "chance", pa.array(probs)
    )
