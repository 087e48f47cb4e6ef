"""The steps of NN-descent and graph search that run inside a task, on one block of nodes.

Inside a block, a node is known by its place. A *circle* holds the neighbours of one node, forwards
and backwards, so that its members are neighbours of neighbours. A neighbour is *fresh* if it was
first met in the last round.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyrail.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    positions_in_segments,
    run_offsets,
    slice_by_size,
)

# Arrays of about this many numbers are multiplied or sorted at a time.
_VALUES_PER_STEP = 1 << 19

# Vectors are gathered so many numbers at a time, and used while they are in the processor's cache.
_CACHED_VALUES = 1 << 16

# The queries that walk together have about this many bytes to note which nodes they have seen.
_VISITED_BYTES = 32 << 20

_SHORTCUTS = 2
_MIN_SCORE = np.finfo(float).min


def run_nn_descent(
    degree: int, settled_share: float, most_rounds: int, block: pa.Table
) -> pa.Table:
    """Add each node's ``links``, and the share of edges that ``changed`` in the last round.

    In the first round, nodes meet in random circles.
    """
    block = block.sort_by("node")
    random = np.random.default_rng(0)
    vectors = _to_padded_matrix(block["vector"]).astype(float)
    count = len(block)
    known = _NeighbourLists(count, degree)
    places = np.arange(count)
    centres = np.concatenate([places // degree, places // degree + count // degree + 1])
    members = np.concatenate([random.permutation(count), random.permutation(count)])
    fresh = np.ones(len(members), bool)
    for _ in range(most_rounds):
        _local_join(vectors, *_build_candidate_matrix(centres, members, fresh), known)
        owners, others, is_new = known.end_round()
        backwards = random.permutation(len(others))
        backwards = backwards[np.argsort(_downcast(others[backwards]), kind="stable")]
        backwards = backwards[
            positions_in_segments(run_offsets(others[backwards])) < degree
        ]
        centres = np.concatenate([owners, others[backwards]])
        members = np.concatenate([others, owners[backwards]])
        fresh = np.concatenate([is_new, is_new[backwards]])
        if (changed := is_new.sum() / (count * degree)) <= settled_share:
            break
    # A few far links, and a ring through all nodes, leave no node out of reach.
    centres = np.concatenate([centres, np.tile(places, 1 + _SHORTCUTS)])
    far = [(places + 1) % count, random.integers(count, size=count * _SHORTCUTS)]
    seats, _ = _build_candidate_matrix(
        centres, np.concatenate([members, *far]), np.ones(len(centres), bool)
    )
    links = to_list_array(
        block["node"].to_numpy()[seats[seats >= 0]],
        lengths_to_offsets((seats >= 0).sum(axis=1)),
    )
    return block.append_column("links", links).append_column(
        "changed", pa.repeat(changed, count)
    )


def search_block(width: int, k: int, asks: pa.Table, block: pa.Table) -> pa.Table:
    """Walk one block's graph with a beam of that ``width``, and list each query's ``k`` best."""
    block = block.sort_by("node")
    queries, vectors = _to_same_width_matrices(asks["vector"], block["vector"])
    ids = asks["vec_id"].to_numpy()
    nodes = block["node"].to_numpy()
    links = _neighbour_indices(block)
    own = pd.Index(block["fingerprint"].to_numpy()).get_indexer(
        asks["fingerprint"].to_numpy()
    )
    firsts = np.where(own >= 0, own, (pd.util.hash_array(ids) % len(nodes)).astype(int))
    width = min(width, len(nodes))
    strides = np.arange(width) * (len(nodes) // width)
    values_per_query = max(width, links.shape[1]) * max(
        vectors.shape[1], links.shape[1]
    )
    step = (
        min(2 * _VALUES_PER_STEP // values_per_query, _VISITED_BYTES // len(nodes)) + 1
    )
    answers = []
    for part in slice_by_size(np.ones(len(ids), int), step):
        starts = (firsts[part, None] + strides) % len(nodes)
        askers, places = _beam_search(vectors, links, queries[part], starts)
        scores = _pair_inner_products(queries[part], askers, vectors, places)
        best = _top_k_indices(k, askers, places, scores)
        best = best[~np.isnan(scores[best])]
        columns = [ids[part][askers[best]], nodes[places[best]], scores[best]]
        answers.append(pa.table(columns, ["query_id", "node", "score"]))
    return pa.concat_tables(answers)


def exact_top_k_scores(
    k: int, skip_own_id: bool, asks: pa.Table, block: pa.Table
) -> pa.Table:
    """Each query's ``k`` highest scores among all vectors of one block."""
    queries, vectors = _to_same_width_matrices(asks["vector"], block["vector"])
    askers = asks["vec_id"].to_numpy()
    ids = block["vec_id"].to_numpy()
    best = np.empty((len(askers), min(k, len(ids))))
    for part in slice_by_size(np.full(len(askers), len(ids)), _VALUES_PER_STEP):
        products = queries[part] @ vectors.T
        if skip_own_id:
            products[askers[part, None] == ids] = -np.inf
        best[part] = np.sort(products)[:, -k:]
    rows, places = np.nonzero(best > -np.inf)
    return pa.table({"query_id": askers[rows], "score": best[rows, places]})


class _NeighbourLists:
    """Each node's best neighbours so far, and the ``floors`` that a score must reach to join them.

    An edge is one number, since numbers sort far faster than rows. Its bits are the owner, the
    leading bits of the negated score, the neighbour, and whether that is fresh.
    """

    def __init__(self, count: int, degree: int):
        self.floors = np.full(count, -np.inf)
        self._degree = degree
        self._node_bits = count.bit_length()
        self._score_bits = 62 - 2 * self._node_bits
        self._edges = np.zeros(0, np.int64)
        self._offers = []
        self._waiting = 0

    def offer(self, owners: np.ndarray, others: np.ndarray, scores: np.ndarray) -> None:
        """Note some finds. They are merged whenever they would fill all lists once."""
        ranks = _flip_float_bits((-scores).view(np.int64)) >> (64 - self._score_bits)
        ranked = (owners << self._score_bits) + ranks + (1 << self._score_bits - 1)
        self._offers.append((ranked << self._node_bits | others) << 1 | 1)
        self._waiting += len(owners)
        if self._waiting >= len(self.floors) * self._degree:
            self._merge()

    def end_round(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each edge's owner and neighbour, and whether it is fresh. Afterwards none is."""
        self._merge()
        edges, self._edges = self._edges, self._edges & ~1
        return (
            edges >> 63 - self._node_bits,
            edges >> 1 & 2**self._node_bits - 1,
            edges & 1 == 1,
        )

    def _merge(self) -> None:
        edges = np.sort(np.concatenate([self._edges, *self._offers]))
        edges = edges[run_offsets(edges >> 1)[:-1]]
        places = positions_in_segments(run_offsets(edges >> 63 - self._node_bits))
        self._edges, self._offers, self._waiting = edges[places < self._degree], [], 0
        lasts = edges[places == self._degree - 1] >> self._node_bits + 1
        owners, ranks = np.divmod(lasts, 1 << self._score_bits)
        leading = (ranks - (1 << self._score_bits - 1)) << (64 - self._score_bits)
        self.floors[owners] = -_flip_float_bits(leading).view(float)


def _flip_float_bits(bits: np.ndarray) -> np.ndarray:
    """Turn the bits of doubles into integers of the same order, or back."""
    return bits ^ (bits >> 63 & 2**63 - 1)


def _local_join(
    vectors: np.ndarray, seats: np.ndarray, is_fresh: np.ndarray, known: _NeighbourLists
) -> None:
    """Score the members of each circle against each other. Two meet only if one is fresh."""
    busy = np.flatnonzero(is_fresh.any(axis=1))
    size = seats.shape[1]
    values_per_circle = size * max(size, vectors.shape[1])
    for part in slice_by_size(
        np.full(len(busy), values_per_circle), _VALUES_PER_STEP // 4
    ):
        places = seats[busy[part]]
        fresh = is_fresh[busy[part]].ravel()
        gathered = vectors.take(places, axis=0)
        products = gathered @ gathered.transpose(0, 2, 1)
        good = np.flatnonzero(products >= known.floors[places][:, :, None])
        one = good // size
        other = good // size**2 * size + good % size
        owners = places.take(one)
        others = places.take(other)
        meet = (
            (fresh[one] | fresh[other]) & (owners >= 0) & (others >= 0) & (one != other)
        )
        known.offer(owners[meet], others[meet], products.take(good[meet]))


def _beam_search(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a node that ends in its beam, or ties with the last one there.

    A beam begins as the query's ``starts``. Each step follows the links of its best node that is
    still pending, until none is.
    """
    askers = np.arange(len(queries))
    wanted = starts
    met = []
    seen = np.zeros(len(queries) * len(vectors), bool)
    floors = np.empty(len(queries))
    beams = starts
    scores = np.full(starts.shape, -np.inf)
    pending = np.full(starts.shape, -np.inf)
    while len(askers):
        marks = wanted + askers[:, None] * len(vectors)
        rows = np.arange(len(askers))
        products = np.empty((*wanted.shape, 1))
        step = _CACHED_VALUES // vectors[wanted[0]].size + 1
        for start in range(0, len(askers), step):
            part = slice(start, start + step)
            products[part] = (
                vectors.take(wanted[part], axis=0) @ queries[askers[part], :, None]
            )
        found = np.where(
            seen.take(marks), -np.inf, np.fmax(products[:, :, 0], _MIN_SCORE)
        )
        seen[marks] = True
        good = np.flatnonzero(found >= np.maximum(scores[:, :1], _MIN_SCORE))
        met.append((marks.take(good), found.take(good)))

        # The partition leaves the least score of each beam in its first place.
        scores = np.hstack([scores, found])
        extra = found.shape[1]
        best = (
            np.argpartition(scores, extra)[:, extra:] + rows[:, None] * scores.shape[1]
        )
        beams = np.hstack([beams, wanted])
        pending = np.hstack([pending, found])
        beams = beams.take(best)
        scores = scores.take(best)
        pending = pending.take(best)
        floors[askers], following = scores[:, 0], pending.argmax(axis=1)
        goes_on, wanted = (
            pending[rows, following] > -np.inf,
            links[beams[rows, following]],
        )
        pending[rows, following] = -np.inf
        if not goes_on.all():
            walking = askers, wanted, beams, scores, pending
            askers, wanted, beams, scores, pending = (each[goes_on] for each in walking)
    marks, found = map(np.concatenate, zip(*met))
    return np.divmod(marks[found >= floors[marks // len(vectors)]], len(vectors))


def _neighbour_indices(block: pa.Table) -> np.ndarray:
    """Each node's links as a row of places, padded with its own."""
    places = pd.Index(block["node"].to_numpy()).get_indexer(
        _flatten_to_numpy(block["links"])
    )
    if (places < 0).any():
        raise ValueError("the index has links between blocks; build it again")
    lengths = block["links"].combine_chunks().value_lengths().to_numpy()
    links = np.repeat(np.arange(len(block))[:, None], lengths.max(), axis=1)
    links[np.arange(links.shape[1]) < lengths[:, None]] = places
    return links


def _pair_inner_products(
    queries: np.ndarray, askers: np.ndarray, vectors: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """The inner product of each pair, added up in the same order wherever the pair stands."""
    scores = np.empty(len(places))
    for part in slice_by_size(np.full(len(places), vectors.shape[1]), _CACHED_VALUES):
        scores[part] = np.einsum(
            "ij,ij->i", vectors[places[part]], queries[askers[part]]
        )
    return scores


def _top_k_indices(
    width: int, owners: np.ndarray, others: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """The places of each owner's ``width`` best others in order, with ties to the lesser.

    Owners are small numbers from 0. Of a pair that repeats, the first counts.
    """
    codes, distinct = pd.factorize(others, sort=True)
    firsts = np.flatnonzero(~pd.Index(owners * len(distinct) + codes).duplicated())
    order = firsts[
        np.lexsort(
            (_downcast(codes[firsts]), -scores[firsts], _downcast(owners[firsts]))
        )
    ]
    return order[positions_in_segments(run_offsets(owners[order])) < width]


def _build_candidate_matrix(
    centres: np.ndarray, members: np.ndarray, fresh: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """One row per circle: its distinct members, padded with -1, and which of them are fresh."""
    bits = int(members.max(initial=0)).bit_length()
    seated = np.sort((centres << bits | members) << 1 | fresh)
    seated = seated[run_offsets(seated >> 1)[1:] - 1]
    sizes = np.diff(run_offsets(seated >> bits + 1))
    is_taken = np.arange(sizes.max(initial=0)) < sizes[:, None]
    seats = np.full(is_taken.shape, -1)
    is_fresh = np.zeros(is_taken.shape, bool)
    seats[is_taken], is_fresh[is_taken] = seated >> 1 & 2**bits - 1, seated & 1
    return seats, is_fresh


def _downcast(codes: np.ndarray) -> np.ndarray:
    """The codes in their least type, which sorts fastest."""
    return codes.astype(np.min_scalar_type(codes.max(initial=0)))


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _to_same_width_matrices(
    some: pa.ChunkedArray, others: pa.ChunkedArray
) -> list[np.ndarray]:
    """Two matrices of doubles, without the components that are padding in all rows of either."""
    matrices = _to_padded_matrix(some), _to_padded_matrix(others)
    shared = min(each.shape[1] for each in matrices)
    return [each[:, :shared].astype(float) for each in matrices]


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows, padded with zeros to the longest."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy()
    values = _flatten_to_numpy(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
