"""Test bundled table lookup sums against a dictionary-based reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyrail.llm import bundled_table
from tallyrail.llm.bundled_table import bundled, build_lookup_requests
from tallyrail.llm.staging import staged
from tests.support import collect_tuples


@pytest.mark.parametrize("size", [0, 1, 60])
def test_sums_include_every_occurrence_of_stored_keys(either_spark, monkeypatch, size):
    monkeypatch.setattr(bundled_table, "_KEYS_PER_BUNDLE", 2)
    rng = random.Random(1)
    keys = [
        -1,
        0,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(96)),
    ]
    lookup = {key: rng.randint(1, 999) for key in keys[:size]}
    batches = [[[]], [[], keys, [-1] * 1000]]
    batches += [
        [rng.choices(keys, k=rng.randint(0, 40)) for _ in range(5)] for _ in range(12)
    ]

    request_tables = []
    for batch in batches:
        lookup_keys = np.array([key for row in batch for key in row], np.int64).view(
            np.uint64
        )
        row_indices = np.repeat(np.arange(len(batch)), [len(row) for row in batch])
        request_tables.append(
            pa.table(
                build_lookup_requests(lookup_keys[::-1], row_indices[::-1], len(batch))
            )
        )
    requests = pa.concat_tables(request_tables)
    requests = either_spark.createDataFrame(
        requests.append_column("row", pa.array(range(len(requests))))
    )
    lookup_rows = [(key, value, 1) for key, value in lookup.items()]
    lookup_df = either_spark.createDataFrame(
        lookup_rows, "key bigint, value bigint, hits tinyint"
    )

    with bundled(lookup_df, most_uses=4000) as bundled_lookup:
        actual = collect_tuples(bundled_lookup.sums(staged(requests.repartition(3))))
    assert not bundled_lookup.table.storageLevel.useDisk
    assert actual == [
        (
            row_id,
            sum(lookup.get(key, 0) for key in row),
            sum(key in lookup for key in row),
        )
        for row_id, row in enumerate(row for batch in batches for row in batch)
    ]
