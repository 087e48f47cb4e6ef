"""End-to-end tests for the LLM queries and the corpus pipeline."""

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyrail.llm import queries, staging
from tallyrail.llm.sharding import HashRing, assign_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.llm.test_packing import WORD_LEVEL, encode_full_text
from tests.llm.test_quality import reference_statistics
from tests.support import assert_same_rows, make_df, collect_by_key, collect_tuples


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
        (queries.boilerplate_removal, queries.BOILERPLATE_REMOVAL_SQL),
    ],
    ids=["near_duplicates", "boilerplate_removal"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(query(spark, str(data_dir)).toArrow(), expected)


def test_shard_digests(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = sorted(
        (
            row["doc_id"],
            len(row["text"].encode()) + 8,
            zlib.crc32(row["text"].encode()),
            "rows",
        )
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    )
    result_df = queries.shard_assignments(spark, str(data_dir))
    assert collect_tuples(result_df, "doc_id", "size", "text_crc32", "law") == expected


@pytest.mark.parametrize("broadcast_values", [staging.BROADCAST_VALUES, 0])
def test_shard_digests_match_written_shards(
    spark, tmp_path, monkeypatch, broadcast_values
):
    monkeypatch.setattr(staging, "BROADCAST_VALUES", broadcast_values)
    # Synthetic texts with duplicate rows, duplicate IDs and null IDs.
    rows = [
        (n % 40, text, "a")
        for n, text in enumerate([*EDGE_CASE_TEXTS, *map(str, range(80))])
    ]
    rows += [(None, "no id", "b"), rows[3]] * 3
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "shard", "slot", "size"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.shard_assignments(spark, str(tmp_path))

    written_rows, digests = Counter(), []
    for file in (Path(unquote(urlparse(uri).path)) for uri in result_df.inputFiles()):
        for row in pq.ParquetFile(file).read().to_pylist():
            written_rows[row["doc_id"], row["text"], row["source"]] += 1
            shard, text = (
                int(file.parent.name.removeprefix("shard=")),
                (row["text"] or "").encode(),
            )
            digests.append(
                (shard, row["slot"], row["doc_id"], len(text) + 8, zlib.crc32(text))
            )
    assert written_rows == Counter(rows)
    columns = ["shard", "slot", "doc_id", "size", "text_crc32"]
    assert collect_tuples(result_df, *columns) == sorted(digests)
    assert collect_tuples(
        assign_shards(result_df.select(*columns[2:]), HashRing(24)), *columns
    ) == sorted(digests)


def test_shard_assignments_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.shard_assignments(spark, str(tmp_path)).isEmpty()


def write_tables(spark, data_dir, rows, labels):
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "row", "kept", "copies", "cut"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def test_source_mix_matches_reference_allocation(spark, tmp_path):
    rng = random.Random(3)
    sources = ["B", "a", "b", "c", "é", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(rng, rng.randint(1, 40)) for _ in range(400)],
    ]
    rows = [
        (n, text, *rng.choices(sources, [2, 9, 9, 1, 4, 9]))
        for n, text in enumerate(texts)
    ]
    write_tables(spark, tmp_path, rows, [])
    sizes = Counter(source for _, text, source in rows for _ in words(text))
    weights = dict(zip(sources, [5, 2, 1] * 2))
    targets = {}
    budget = 1.5 * sum(sizes.values())
    for source in sorted(sources, key=lambda src: sizes[src] / weights[src]):
        targets[source] = min(
            budget * weights[source] / sum(weights.values()), 2 * sizes[source]
        )
        budget -= targets[source]
        del weights[source]

    actual = collect_tuples(
        queries.source_mix(spark, str(tmp_path)), "doc_id", "size", "target", "taken"
    )
    expected = [
        (n, len(words(text)), pytest.approx(targets[src])) for n, text, src in rows
    ]
    assert [row[:3] for row in actual] == expected
    for source in sources:
        sampled_words = sum(row[3] for row in actual if rows[row[0]][2] == source)
        assert sampled_words == pytest.approx(targets[source], abs=40)


def test_quality_verdicts_match_reference_statistics_and_threshold(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c " * 40,
        *[random_text(rng, 45 + n) for n in range(40)],
    ]
    write_tables(spark, tmp_path, enumerate(texts), [(30, 1)])
    actual = collect_tuples(queries.quality_verdicts(spark, str(tmp_path)))
    assert len(actual) == len(texts) and actual[30][7]
    for (_, *counts, failed_rules, is_kept), (score, threshold), text in zip(
        [row[:8] for row in actual], [row[-2:] for row in actual], texts
    ):
        assert tuple(counts) == reference_statistics(text or "")
        assert failed_rules == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert is_kept == (not failed_rules and score < threshold)


def test_chat_digests_match_source_turns(spark):
    # Synthetic turns, some of which contain special-token strings.
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]"] * 60
    turns = [
        {
            "conv_id": n % 2,
            "turn": n,
            "role": ["user", "assistant"][n % 3 > 0],
            "text": text,
        }
        for n, text in enumerate(texts)
    ]
    expected = {}
    for conv_id in (0, 1):
        messages = [(turn["role"], turn["text"] or "") for turn in turns[conv_id::2]]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        expected[conv_id] = tuple(
            sha256(content.encode()).hexdigest() for content in (transcript, loss_text)
        )
    turns_df = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", turns
    )
    assert (
        collect_by_key(
            queries.chat_digests(turns_df), "conv_id", "turns_sha256", "loss_sha256"
        )
        == expected
    )


def test_nearest_neighbours_are_exact_on_small_input_with_invalid_vectors(
    spark, tmp_path
):
    valid_vectors = dict(
        enumerate(np.random.default_rng(5).integers(1, 4, (41, 3)).tolist())
    )
    vectors = valid_vectors | {
        60: None,
        80: [0, 0, 0],
        81: [1, None, 1],
        82: [1, float("inf"), 1],
    }
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors.items()
    ]
    embeddings_df = make_df(spark, "vec_id bigint, embedding array<double>", rows)
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = []
    for query_id in (0, 20, 40):
        ranked = sorted(
            (-np.dot(valid_vectors[query_id], valid_vectors[n]), n)
            for n in valid_vectors
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:20], 1)
        ]
    result_df = queries.nearest_neighbours(spark, str(tmp_path))
    assert collect_tuples(result_df, "query_id", "rank", "vec_id", "score") == expected


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # Synthetic text with a shared boilerplate header, plus duplicates and low-quality variants.
    rng = random.Random(9)
    bodies = {n: random_text(rng, 30_000 if n == 5 else 300) for n in range(120)}
    rows = [
        (n, f"home and contact\n{body}", [*"abcde", None][n % 6])
        for n, body in bodies.items()
    ]
    rows += [
        rows[7],
        (200, bodies[1], "a"),
        (201, replace_random_words(rng, bodies[2], 3), "b"),
    ]
    rows += [(300 + n, bodies[n].upper().replace(" ", "### "), "c") for n in range(4)]
    rows += [(400 + n, text, "d") for n, text in enumerate(EDGE_CASE_TEXTS)]
    write_tables(
        spark, tmp_path, rows, [*[(n, 1) for n in bodies], (300, 0), (301, 0), (302, 0)]
    )

    docs = queries.read_table(spark, str(tmp_path), "documents")
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        results.append(docs := spark.read.parquet(f"{tmp_path}/{name}"))
    filtered, stripped, deduplicated, mixed = (
        collect_tuples(df, "doc_id", "text") for df in results[:4]
    )

    assert [row[0] for row in filtered] == sorted([*bodies, 7, 200, 201])
    assert [doc_id for doc_id, text in stripped if "home and contact" in text] == [0]
    assert deduplicated == [
        (0, rows[0][1]),
        *[(n, bodies[n]) for n in sorted([*range(1, 120), 7])],
    ]
    assert set(mixed) <= set(deduplicated) and len(mixed) > len(deduplicated)
    chunks = collect_tuples(results[4], "doc_id", "start")
    assert Counter(doc_id for doc_id, start in chunks if start == 0) == Counter(
        n for n, _ in mixed
    )
    unpacked = defaultdict(bytes)
    for doc_id, copy, _, ids in collect_tuples(
        results[4], "doc_id", "copy", "start", "ids"
    ):
        unpacked[doc_id, copy] += ids
    decoded = [
        (n, np.frombuffer(ids, "<u4").tolist()) for (n, _), ids in unpacked.items()
    ]
    assert decoded == [
        (n, [*encode_full_text(WORD_LEVEL, text), 1]) for n, text in mixed
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
