"""Test that word hashes round-trip through staged token blocks. All texts are synthetic."""

import pyarrow as pa

from tallyrail.llm.staging import single_row_scan_batches, staged_blocks
from tallyrail.llm.token_blocks import read_blocks, build_token_blocks
from tallyrail.llm.words import hash_words
from tests.llm.corpus import make_documents_df


def test_block_round_trips_when_vocabulary_exceeds_uint16_range(spark):
    text = " ".join(str(i * 7 % 140_001) for i in range(200_000))
    blocks_df = build_token_blocks(
        make_documents_df(spark, [(1, text)]), lambda texts: hash_words(texts)[0]
    )
    with staged_blocks(blocks_df) as staged_df, single_row_scan_batches(spark):
        table = staged_df.toArrow()
    ((hashes, codes),) = read_blocks(table.to_batches())
    assert (len(hashes), table["n_tokens"].to_pylist()) == (140_001, [200_000])
    assert hashes[codes].tolist() == hash_words(pa.array([text]))[0].tolist()
