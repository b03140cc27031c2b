"""Exact Jaccard similarity links within candidate groups, counted without materializing the pairs.

Each group is split into blocks of bounded size, and a task compares two blocks by matrix product.
In a large group, each set is first delta-encoded as its symmetric difference from the group's
centroid, which preserves all distances and is much smaller. Sets close enough to the centroid (the
core) are linked to one another by the triangle inequality, so a tight cluster of near-duplicates
takes linear time. Only pairs that involve one of the remaining sets (the fringe) are compared.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, expr, pmod, struct, xxhash64

from layerlake.llm import arrays
from layerlake.llm.batches import map_batches, map_groups, sliced_udf
from layerlake.llm.columns import with_struct_fields
from layerlake.llm.grouping import materialize_lookup
from layerlake.llm.shingles import build_shingle_sets
from layerlake.operators.execution import scratch_table

# Added to a set's size to compute its load, so the number of sets per block is also bounded.
SET_OVERHEAD = 512
# Tokens shared by more than this fraction of pairs are cheaper to count in a dense matrix product.
_DENSE_TOKEN_THRESHOLD = 1 / 256
_MAX_MATRIX_CELLS = 2**21
_LINKS_SCHEMA = "node long, root long, links long"


class VerificationConfig(NamedTuple):
    """Set comparison settings. If ``counted`` is false, only connected components must be exact."""

    threshold: Fraction
    shingle_words: int
    block_load: int
    counted: bool


class _Block(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, members: pa.Scalar) -> "_Block":
        *numeric_fields, packed_tokens = members.values.flatten()
        tokens, offsets = arrays.unpack(packed_tokens, np.uint64)
        return cls(
            *(values.to_numpy() for values in numeric_fields), tokens, np.diff(offsets)
        )

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted tokens and the index of the set each one belongs to."""
        order = np.argsort(self.tokens)
        return (
            self.tokens[order],
            np.repeat(np.arange(len(self.nodes)), self.counts)[order],
        )


def _intersection_sizes(left: _Block, right: _Block) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets of two blocks."""
    shape = len(left.nodes), len(right.nodes)
    postings = (
        [left.postings()] * 2 if left is right else [left.postings(), right.postings()]
    )
    (left_tokens, left_sets), (right_tokens, right_sets) = postings
    left_starts = np.flatnonzero(np.diff(left_tokens, prepend=~left_tokens[:1]))
    left_counts = np.diff(left_starts, append=len(left_tokens))
    right_starts = np.searchsorted(right_tokens, left_tokens[left_starts])
    right_counts = (
        np.searchsorted(right_tokens, left_tokens[left_starts], "right") - right_starts
    )
    pair_counts = left_counts * right_counts
    is_dense = pair_counts > _DENSE_TOKEN_THRESHOLD * shape[0] * shape[1]

    def build_incidence_matrix(
        sets: np.ndarray, starts: np.ndarray, counts: np.ndarray, num_sets: int
    ):
        matrix = np.zeros((num_sets, len(starts)), np.float32)
        matrix[
            sets[arrays.concat_ranges(starts, counts)],
            np.repeat(np.arange(len(starts)), counts),
        ] = 1
        return matrix

    intersections = np.zeros(shape, np.int64)
    dense_ids = np.flatnonzero(is_dense)
    for chunk in arrays.slice_by_size(
        np.full(len(dense_ids), max(shape)), _MAX_MATRIX_CELLS
    ):
        token_ids = dense_ids[chunk]
        left_matrix = build_incidence_matrix(
            left_sets, left_starts[token_ids], left_counts[token_ids], shape[0]
        )
        right_matrix = build_incidence_matrix(
            right_sets, right_starts[token_ids], right_counts[token_ids], shape[1]
        )
        intersections += (left_matrix @ right_matrix.T).astype(np.int64)
    sparse_ids = np.flatnonzero(~is_dense & (pair_counts > 0))
    for chunk in arrays.slice_by_size(pair_counts[sparse_ids], _MAX_MATRIX_CELLS):
        token_ids = sparse_ids[chunk]
        repeated_ids = np.repeat(token_ids, left_counts[token_ids])
        rows = left_sets[
            arrays.concat_ranges(left_starts[token_ids], left_counts[token_ids])
        ]
        columns = right_sets[
            arrays.concat_ranges(right_starts[repeated_ids], right_counts[repeated_ids])
        ]
        flat_indices = np.repeat(rows * shape[1], right_counts[repeated_ids]) + columns
        intersections += np.bincount(
            flat_indices, minlength=intersections.size
        ).reshape(shape)
    return intersections


def _compare_blocks(blocks: pa.Array, threshold: Fraction) -> np.ndarray:
    """Compare the sets within one block or between two blocks.

    Returns the node, component root and number of linked copies for each set that has a link.
    """
    decoded_blocks = [_Block.of(block) for block in blocks]
    left = decoded_blocks[0]
    right = decoded_blocks[-1]
    # 2 * union = size_sums + distances, and 2 * intersection = size_sums - distances.
    distances = (
        left.counts[:, None] + right.counts - 2 * _intersection_sizes(left, right)
    )
    size_sums = left.sizes[:, None] + right.sizes
    numerator, denominator = threshold.as_integer_ratio()
    is_linked = (denominator + numerator) * distances <= (
        denominator - numerator
    ) * size_sums
    if left is right:
        np.fill_diagonal(is_linked, False)
        nodes = left.nodes
        link_counts = is_linked @ left.copies
        right_offset = 0
    else:
        nodes = np.concatenate([left.nodes, right.nodes])
        right_offset = len(left.nodes)
        link_counts = np.concatenate(
            [is_linked @ right.copies, left.copies @ is_linked]
        )
    # Merging on each set's first link connects most nodes, leaving few other links to process.
    rows = np.flatnonzero(is_linked.any(axis=1))
    roots = arrays.union_components(
        np.arange(len(nodes)), rows, is_linked.argmax(axis=1)[rows] + right_offset
    )
    columns = np.flatnonzero(is_linked.any(axis=0))
    roots = arrays.union_components(
        roots, is_linked.argmax(axis=0)[columns], columns + right_offset
    )
    rows, columns = np.nonzero(
        is_linked & (roots[: len(left.nodes), None] != roots[right_offset:])
    )
    roots = arrays.union_components(roots, rows, columns + right_offset)
    return np.stack([nodes, nodes[roots], link_counts])[:, link_counts > 0]


def _collect_blocks(members_df: DataFrame, *keys: str) -> DataFrame:
    member_struct = struct("node", "copies", "size", "tokens")
    return members_df.groupBy(*keys).agg(collect_list(member_struct).alias("members"))


def _delta_encode_sets(members_df: DataFrame, config: VerificationConfig) -> DataFrame:
    """Replace ``tokens`` with the symmetric difference from the group centroid and add ``core``.

    A set that lacks ``m`` tokens of centroid ``C`` and has ``e`` extra tokens is in the core if
    ``m + threshold * e <= (1 - threshold) * |C| / 2``. Any two such sets meet the threshold.
    This holds for any centroid, so a majority vote over one block is sufficient. If links are not
    counted, the centroid is the set nearest to that majority, and the core is all sets linked to it.
    """
    numerator, denominator = config.threshold.as_integer_ratio()

    def compute_centroid(sets: pa.Array) -> bytes:
        tokens, offsets = arrays.unpack(sets, np.uint64)
        distinct_tokens, token_ids, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_majority = 2 * counts > len(sets)
        if config.counted:
            return distinct_tokens[is_majority].tobytes()
        return sets[
            arrays.row_sums(np.where(is_majority[token_ids], 1, -1), offsets).argmax()
        ].as_py()

    def compute_centroids(samples: pa.Array) -> pa.Array:
        return pa.array(
            [compute_centroid(sample.values) for sample in samples], pa.binary()
        )

    def compute_deltas(centroids: pa.Array, sets: pa.Array) -> pa.Array:
        deltas, is_core = [], []
        for packed_pair in zip(centroids.to_pylist(), sets.to_pylist()):
            centroid, tokens = (
                np.frombuffer(value or b"", np.uint64) for value in packed_pair
            )
            delta = np.setxor1d(centroid, tokens, assume_unique=True)
            num_missing = (len(delta) + len(centroid) - len(tokens)) // 2
            weighted_distance = denominator * num_missing + numerator * (
                len(delta) - num_missing
            )
            deltas.append(delta.tobytes())
            is_core.append(
                (2 if config.counted else 1) * weighted_distance
                <= (denominator - numerator) * len(centroid)
            )
        return arrays.to_struct_array(tokens=deltas, core=is_core)

    samples_df = members_df.filter(pmod(xxhash64("node"), "blocks") == 0).groupBy(
        "group"
    )
    samples_df = samples_df.agg(collect_list("tokens").alias("sample"))
    centroid_col = sliced_udf(lambda: compute_centroids, "binary")("sample").alias(
        "centre"
    )
    joined_df = materialize_lookup(samples_df.select("group", centroid_col)).join(
        members_df, ["group"], "left"
    )
    delta_udf = sliced_udf(lambda: compute_deltas, "tokens binary, core boolean")
    return with_struct_fields(joined_df, delta_udf("centre", "tokens")).drop(
        "centre", "blocks"
    )


def _find_large_group_links(
    members_df: DataFrame, config: VerificationConfig
) -> DataFrame:
    load_sql = f"(octet_length(tokens) / 8 + {SET_OVERHEAD}) / {config.block_load}"
    members_df = scratch_table(_delta_encode_sets(scratch_table(members_df), config))
    group_stats_df = members_df.groupBy("group").agg(
        expr(f"ceil(sum(if(core, 0, {load_sql}))) AS fringe_blocks"),
        expr(f"ceil(sum(if(core, {load_sql}, 0))) AS core_blocks"),
        expr("sum(if(core, copies, 0)) AS core_copies"),
        expr("min(if(core, node, NULL)) AS core_root"),
    )
    block_sql = """if(core, fringe_blocks + pmod(xxhash64(node), core_blocks),
        pmod(xxhash64(node), fringe_blocks))"""
    members_df = (
        materialize_lookup(group_stats_df)
        .join(members_df, ["group"])
        .withColumn("block", expr(block_sql))
    )
    core_links_df = members_df.filter("core").selectExpr(
        "node", "core_root", "core_copies - copies"
    )

    # Pair each fringe block with every block, and each core block only with the fringe blocks.
    block_keys = ("group", "block", "fringe_blocks", "core_blocks")
    paired_blocks_sql = (
        "sequence(0, fringe_blocks - 1 + if(block < fringe_blocks, core_blocks, 0))"
    )
    block_pairs_df = (
        _collect_blocks(members_df.filter("fringe_blocks > 0"), *block_keys)
        .withColumn("partner", explode(expr(paired_blocks_sql)))
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .select("group", "low", "high", "members")
    )

    def compare_block_pairs(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Sequence]:
        is_diagonal = batch["low"].to_numpy() == batch["high"].to_numpy()
        for start, stop in zip(offsets, offsets[1:]):
            # Hashing can leave a block empty. Skip that pair, since the other block's internal
            # links are counted elsewhere.
            if is_diagonal[start] or stop - start == 2:
                yield _compare_blocks(batch["members"][start:stop], config.threshold)

    return map_groups(
        block_pairs_df, ["group", "low", "high"], compare_block_pairs, _LINKS_SCHEMA
    ).union(core_links_df)


def find_exact_links(
    members_df: DataFrame, config: VerificationConfig, any_large: bool
) -> DataFrame:
    """Return ``(node, root, links)`` rows for the linked sets, possibly several per set.

    ``members_df`` is a materialized table with each set's ``node``, ``text``, ``size``, number of
    ``copies``, ``group`` and the number of ``blocks`` needed for the group's load. A set's
    ``links`` sum to the total copies of all other sets that meet the similarity threshold with it.
    The ``(node, root)`` edges form the same connected components as those links.
    """

    def shingle_texts(texts: pa.Array) -> pa.Array:
        return arrays.pack(*build_shingle_sets(texts, config.shingle_words))

    def with_tokens(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "tokens", sliced_udf(lambda: shingle_texts, "binary")("text")
        ).drop("text")

    def compare_small_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            groups = (batch["members"][row : row + 1] for row in range(len(batch)))
            yield np.hstack(
                [_compare_blocks(group, config.threshold) for group in groups]
            )

    small_groups_df = _collect_blocks(
        with_tokens(members_df.filter("blocks = 1")), "group"
    )
    links_df = map_batches(
        small_groups_df.select("members"), compare_small_groups, _LINKS_SCHEMA
    )
    if not any_large:
        return links_df
    return links_df.union(
        _find_large_group_links(with_tokens(members_df.filter("blocks > 1")), config)
    )
