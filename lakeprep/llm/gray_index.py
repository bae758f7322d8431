"""Link 64-bit codes within a small Hamming distance using a tree index over their Gray order.

Adjacent codes in Gray order share many bits. Each tree node covers a contiguous range of that order
and stores the masked bit pattern common to its codes, so the distance between two nodes' patterns
is a lower bound for every pair of codes under them. Patterns only gain bits with depth, so a node
pair is pruned as soon as its lower bound exceeds the maximum distance. This is the HA-Index of Tang
et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce"
(2015).

To distribute the search across tasks, the bits are split into ``max_distance + 1`` blocks, so that
linked codes match exactly on at least one block. The codes are sorted once per block, rotated to
make that block the prefix, and only codes with the same prefix need to be compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.arrays import Batches
from lakeprep.sources.scratch import Store

# Number of codes a task indexes at a time, and number of node pairs it compares at a time.
CODES_PER_PAGE = 1 << 20
MAX_PAIRS_IN_MEMORY = 1 << 15

_PAGE_SCHEMA = "shift int, block long, first long, ones long, zeros long, codes binary"
_SIGN_BIT = -(1 << 63)


def find_spanning_edges(
    codes_df: DataFrame,
    max_distance: int,
    store: Store,
    page_codes: int = CODES_PER_PAGE,
) -> DataFrame:
    """Return edges ``(code, other)`` spanning the components of codes within ``max_distance``.

    ``codes_df`` must have a single column of distinct longs. A cluster of n similar codes yields
    about n edges instead of all pairs. Skewed prefix blocks are split into pages across tasks.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    block_bits = 64 // (max_distance + 1)
    paginate = partial(_split_into_pages, block_bits, page_codes)
    pages_df = store(
        _sort_by_gray_code(codes_df, max_distance + 1, block_bits).mapInArrow(
            paginate, _PAGE_SCHEMA
        )
    )
    search_df = pages_df.select("shift", "codes").unionByName(
        _candidate_page_pairs(pages_df, max_distance)
    )
    return search_df.mapInArrow(
        partial(_search_pages, block_bits, max_distance), "code long, other long"
    )


def find_hamming_components(
    codes: np.ndarray, max_distance: int, match_mask: int = 0
) -> np.ndarray:
    """Label each code with the smallest index in its connected component.

    Two codes are connected if they differ in at most ``max_distance`` bits, none of which are in
    ``match_mask``. Any input order gives the same components, but Gray order is fastest.
    """
    ones = _build_tree_levels(codes, np.bitwise_and)
    zeros = _build_tree_levels(~codes, np.bitwise_and)
    roots = np.arange(len(codes))
    node_roots, edge_batches = _common_roots(roots), []
    stack = [(len(ones) - 1, np.zeros((2, 1), np.intp))]
    while stack:
        level, pairs = stack.pop()
        left, right = pairs
        level_ones = ones[level]
        level_zeros = zeros[level]
        level_roots = node_roots[level]
        diff_bits = (
            level_ones[left] & level_zeros[right]
            | level_zeros[left] & level_ones[right]
        )
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & match_mask == 0
        )
        pairs = pairs[
            :,
            is_candidate
            & ((level_roots[left] < 0) | (level_roots[left] != level_roots[right])),
        ]
        if level:
            children = _child_pairs(pairs, len(ones[level - 1]))
            chunk_starts = range(0, children.shape[1], MAX_PAIRS_IN_MEMORY)
            stack += [
                (level - 1, children[:, i : i + MAX_PAIRS_IN_MEMORY])
                for i in chunk_starts
            ]
        elif pairs.size:
            edge_batches.append(pairs)
        if edge_batches and (
            not stack or sum(edges.size for edges in edge_batches) >= len(codes)
        ):
            roots = _merge(roots, np.hstack(edge_batches))
            node_roots, edge_batches = _common_roots(roots), []
    return roots


def _build_tree_levels(leaves: np.ndarray, combine: np.ufunc) -> list[np.ndarray]:
    """Build a binary tree bottom-up and return its levels from the leaves to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(combine.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2)))
    return levels


def _common_roots(roots: np.ndarray) -> list[np.ndarray]:
    """Return the root shared by each node's codes, or -1. Used to skip already connected nodes."""
    level_bounds = zip(
        _build_tree_levels(roots, np.minimum), _build_tree_levels(roots, np.maximum)
    )
    return [
        np.where(min_root == max_root, min_root, -1)
        for min_root, max_root in level_bounds
    ]


def _child_pairs(pairs: np.ndarray, n_children: int) -> np.ndarray:
    child_offsets = np.array([[[0, 0, 1, 1]], [[0, 1, 0, 1]]])
    children = (2 * pairs[:, :, None] + child_offsets).reshape(2, -1)
    return children[:, (children[0] <= children[1]) & (children[1] < n_children)]


def _merge(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _sort_by_gray_code(
    codes_df: DataFrame, n_blocks: int, block_bits: int
) -> DataFrame:
    """Return every block rotation of each code, sorted by rotation and Gray code rank."""
    shifts = F.explode(F.lit([block * block_bits for block in range(n_blocks)])).alias(
        "shift"
    )
    exploded_df = codes_df.toDF("code").select(shifts, "code")
    rotated_code = F.expr(
        "shiftleft(code, shift) | shiftrightunsigned(code, 64 - shift)"
    )
    ranked_df = exploded_df.withColumn("code", rotated_code).withColumn(
        "rank", F.col("code")
    )
    for bits in (1, 2, 4, 8, 16, 32):
        ranked_df = ranked_df.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {bits})")
        )
    sort_keys = ["shift", F.col("rank").bitwiseXOR(_SIGN_BIT)]
    return (
        ranked_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("rank")
    )


def _split_into_pages(block_bits: int, page_codes: int, batches: Batches) -> Batches:
    """Split the sorted codes into pages, which form the upper nodes of the tree.

    A chunk's first and last prefix blocks may continue in other chunks. They get separate pages
    with ``block`` set, so that it can be used as a join key.
    """
    for shift, codes in _iter_code_chunks(batches, page_codes):
        blocks = codes >> (64 - block_bits)
        boundaries = np.flatnonzero(np.diff(blocks)) + 1
        for start, end in pairwise(
            sorted({0, *boundaries[:1], *boundaries[-1:], len(codes)})
        ):
            page = codes[start:end]
            is_boundary_page = start == 0 or end == len(codes)
            yield pa.record_batch(
                {
                    "shift": pa.array([shift], pa.int32()),
                    "block": pa.array(
                        [blocks[start] if is_boundary_page else None], pa.int64()
                    ),
                    "first": page[:1],
                    "ones": [np.bitwise_and.reduce(page)],
                    "zeros": [np.bitwise_and.reduce(~page)],
                    "codes": [page.tobytes()],
                }
            )


def _iter_code_chunks(
    batches: Batches, chunk_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield chunks of at most ``chunk_size`` consecutive codes with the same rotation."""
    shift, buffer = None, np.empty(0, np.int64)
    for batch in batches:
        shifts = batch["shift"].to_numpy()
        codes = batch["code"].to_numpy()
        for next_shift in np.unique(shifts):
            if next_shift != shift and len(buffer):
                yield shift, buffer
                buffer = buffer[:0]
            shift = next_shift
            buffer = np.concatenate([buffer, codes[shifts == next_shift]])
            while len(buffer) > chunk_size:
                yield shift, buffer[:chunk_size]
                buffer = buffer[chunk_size:]
    if len(buffer):
        yield shift, buffer


def _candidate_page_pairs(pages_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the concatenated codes of each same-block page pair whose patterns allow a match.

    The self-join uses only the bit patterns. The codes are joined back for the remaining pairs.
    """
    pages_df = pages_df.filter("block IS NOT NULL")
    left_df, right_df = (pages_df.drop("codes").alias(side) for side in ("l", "r"))
    min_distance = F.expr("bit_count(l.ones & r.zeros | l.zeros & r.ones)")
    pairs_df = (
        left_df.join(right_df, ["shift", "block"])
        .filter(F.expr("l.first < r.first") & (min_distance <= max_distance))
        .selectExpr("shift", "l.first AS earlier", "r.first AS later")
    )
    for side in ("earlier", "later"):
        codes_df = pages_df.select("shift", "first", "codes").toDF(
            "shift", side, f"{side}_codes"
        )
        pairs_df = pairs_df.join(codes_df, ["shift", side])
    return pairs_df.select(
        "shift", F.concat("earlier_codes", "later_codes").alias("codes")
    )


def _search_pages(block_bits: int, max_distance: int, batches: Batches) -> Batches:
    prefix_mask = (1 << 64) - (1 << (64 - block_bits))
    for batch in batches:
        for shift, page in zip(batch["shift"].to_pylist(), batch["codes"]):
            rotated_codes = np.frombuffer(page.as_py(), np.uint64)
            roots = find_hamming_components(rotated_codes, max_distance, prefix_mask)
            codes = (rotated_codes >> shift | rotated_codes << (64 - shift) % 64).view(
                np.int64
            )
            is_non_root = roots != np.arange(len(roots))
            yield pa.record_batch(
                {"code": codes[is_non_root], "other": codes[roots[is_non_root]]}
            )
