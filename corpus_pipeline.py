"""Corpus pipeline that turns raw documents into packed training sequences.

Every stage has the signature ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the input tables, and
processes the full output of the previous stage. All stages but the last preserve their input
columns, including any extra ones. Texts are never truncated, and empty input gives empty output.
Each result is written as Parquet to the shared checkpoint directory, so losing an executor never
causes a completed stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.llm.line_dedup import drop_boilerplate
from tallyrail.llm.mixing import apply_mix
from tallyrail.llm.near_dedup import drop_near_duplicates
from tallyrail.llm.quality import drop_low_quality
from tallyrail.llm.queries import production_mix, production_pieces, read_table
from tallyrail.llm.staging import staged
from tallyrail.sources.scratch import ScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a hard quality rule or that the forest model flags as outliers.

    Null and empty texts fail the hard rules. Length alone never makes a document an outlier.
    Duplicate rows get the same result.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and drop documents that lose all their words.

    The document with the lowest id keeps each such line, so one copy of a widely reprinted text is
    retained. Null and empty texts pass through unchanged, and duplicate rows get the same result.
    """
    return drop_boilerplate(docs, keep_first=True)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Documents are linked when their five-word shingle similarity is at least 0.8. Texts without
    words and rows without an id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, so that each source's share of words approximates its weight.

    A null source is treated as its own source, and a null text counts as zero words. Rows that
    share an id are sampled together.
    """
    return apply_mix(docs, production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per sequence segment.

    Token ``ids`` are encoded as little-endian 32-bit integers. Every copy of a document is packed.
    A null text yields only the end-of-document token, and a long text spans several sequences.
    """
    return production_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark):
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = staged(
                stage(spark, docs, sf_dir), lasting=stage_number == len(STAGES)
            )
    return docs
