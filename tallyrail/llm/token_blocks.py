"""A table of a corpus's hashed tokens, for jobs that scan them many times.

Each row is a dictionary-encoded *block* for one chunk of texts. It stores each distinct hash once,
plus a *code* (dictionary index) per token, which takes about half the space of a hash per token.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyrail.llm.arrays import pack_segments, unpack_segments
from tallyrail.llm.tasks import Batches, map_batches, iter_chunk_slices, sanitized_text


def build_token_blocks(
    docs: DataFrame, tokenize: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Encode the uint64 hashes returned by ``tokenize`` as blocks, each with its ``n_tokens``."""
    texts = docs.select(sanitized_text().alias("text"))
    schema = "n_tokens bigint, hashes binary, codes binary"
    return map_batches(texts, partial(_write_blocks, tokenize), schema)


def read_blocks(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's distinct hashes and each token's index into them."""
    for batch in batches:
        for row in range(len(batch)):
            hashes, _ = unpack_segments(batch["hashes"][row : row + 1], np.uint64)
            split_codes, _ = unpack_segments(batch["codes"][row : row + 1], np.uint16)
            low, high = split_codes.reshape(2, -1)
            yield hashes, high.astype(np.int32) << 16 | low


def _write_blocks(
    tokenize: Callable[[pa.Array], np.ndarray], batches: Batches
) -> Batches:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            codes, hashes = pd.factorize(tokenize(batch["text"][chunk]))
            # The high 16 bits are usually zero, so storing them contiguously compresses well.
            split_codes = np.concatenate(
                [codes.astype(np.uint16), (codes >> 16).astype(np.uint16)]
            )
            yield pa.record_batch(
                {
                    "n_tokens": [len(codes)],
                    "hashes": pack_segments(hashes, np.array([0, len(hashes)])),
                    "codes": pack_segments(
                        split_codes, np.array([0, len(split_codes)])
                    ),
                }
            )
