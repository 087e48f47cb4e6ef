"""Queries that run each operator with production settings on the full tables in a directory."""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyrail.llm import alignment, mixing, neighbours, packing, suffix_tree
from tallyrail.llm.chat import format_conversations, parse_conversations
from tallyrail.llm.line_dedup import LEAST_SITES, strip_boilerplate
from tallyrail.llm.minhash import Similarity
from tallyrail.llm.near_dedup import cluster_near_duplicates
from tallyrail.llm.ngram_buckets import NgramHasher
from tallyrail.llm.passage_dedup import PassageDedupConfig, remove_repeats
from tallyrail.llm.quality import evaluate_quality
from tallyrail.llm.resampling import SamplingConfig, Importance, resample
from tallyrail.llm.secret_scan import GENERIC_RULES, RULES, find_secrets
from tallyrail.llm.sharding import HashRing, assign_shards, write_shards
from tallyrail.llm.staging import hint_build_side, staged
from tallyrail.llm.vocabularies import ByteLevelVocabulary, PieceVocabulary
from tallyrail.sources.scratch import ScratchSpace

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# Storage size of a record, excluding its text.
RECORD_OVERHEAD_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a similarity threshold of 0.85 and flag the documents to keep."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(0.85)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other
    FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the generic kinds.

    Spans cover the full match, so an assignment's span starts at its keyword.
    """
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = [replace(rule, whole_match=True) for rule in RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    verified = F.filter("secrets", lambda span: span["verified"])
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(serialize_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
        size(verified).cast("bigint").alias("n_verified"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    split_bucket = crc32(col("doc_id").cast("string").cast("binary")) % 10
    held_out = split_bucket.eqNullSafe(0)
    scores = suffix_tree.score(docs, suffix_tree.train(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def production_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix of 1.5 times the corpus word count, using each document at most twice."""
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, total_share=1.5, most_repeats=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = production_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned = strip_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


BOILERPLATE_REMOVAL_SQL = rf"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM numbered
), boilerplate AS (
    SELECT content, true AS removed FROM lines WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT source) >= {LEAST_SITES}
)
SELECT doc_id, count(place) AS n_lines, count(removed) AS n_removed,
    CASE WHEN count(place) > 0 THEN coalesce(
        string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN boilerplate USING (content)
GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and ``kept`` flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    results = evaluate_quality(docs, labels)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one.

    Full documents are written as shards to the shared checkpoint directory and retained until the
    application exits. All output columns describe the rows read back from those shards.
    """
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    digest_cols = [
        "doc_id",
        (length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    ]
    # Ranking would copy the texts several times, so join them to their assignments afterwards. Ids
    # may be null or duplicated, so use the source file and row index as a unique join key.
    row_key = {
        "_file": xxhash64("_metadata.file_path"),
        "_row": col("_metadata.row_index"),
    }
    assignment_cols = ["shard", "slot", "home_shard"]
    docs = (
        read_table(spark, data_dir, "documents")
        .withColumns(row_key)
        .drop(*assignment_cols)
    )
    output_dir = ScratchSpace(spark).new_path()
    with ScratchSpace(spark):
        digests = staged(docs.select(*digest_cols, *row_key))
        assigned = assign_shards(digests, HashRing(shards=24), ignored=list(row_key))
        assignments = staged(assigned.select(*row_key, *assignment_cols))
        sharded_docs = docs.join(hint_build_side(assignments), list(row_key)).drop(
            *row_key
        )
        write_shards(sharded_docs, output_dir)
    shards = spark.read.schema(sharded_docs.schema).parquet(output_dir)
    return shards.select(
        *digest_cols,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def production_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and return one row per document piece.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    sequences = packing.pack(
        docs, tokenizer_path, packing.PackingConfig(end_id=1, length=2048)
    )
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return production_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Hash each conversation's turns and loss mask after a format and parse round trip."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )

    def hash_parts(text: Column) -> Column:
        sorted_parts = sort_array(collect_list(struct("part", text.alias("text"))))
        return sha2(array_join(sorted_parts["text"], ""), 256)

    return (
        parse_conversations(format_conversations(turns))
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            hash_parts(array_join(lines, "")).alias("turns_sha256"),
            F.sum(length("loss_text")).alias("loss_chars"),
            hash_parts(col("loss_text")).alias("loss_sha256"),
            F.sum(length("formatted")).alias("formatted_chars"),
            F.sum("n_escaped").alias("n_escaped"),
        )
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    graph = neighbours.build_graph(embeddings)
    return neighbours.search_to_recall(
        graph, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark and rank the sampled 5%."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    importance = Importance.fit(docs, target, NgramHasher(longest=3, buckets=10_000))
    resampled = resample(
        docs, importance, SamplingConfig(share=0.05, least_words=20, seed=42)
    )
    return resampled.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def token_alignment(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = alignment.TokenizerPair(
        ByteLevelVocabulary(os.path.join(vocab_dir, BYTE_LEVEL_FILE)),
        PieceVocabulary(os.path.join(vocab_dir, PIECE_FILE)),
    )
    docs = read_table(spark, data_dir, "documents")
    count_cols = ["n_a", "n_b", "n_groups"]
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = alignment.align(
        docs, tokenizers, [*count_cols, "links", "groups"]
    ).select("doc_id", *count_cols, "links", digest.alias("groups_sha256"))
    with_support = alignment.with_link_support(aligned)
    return with_support.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's passages of 50 or more bytes that also occur in an earlier one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    zero = lit(0).cast("bigint")
    n_removed = aggregate(
        "removed", zero, lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(docs, PassageDedupConfig(length=50)).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
