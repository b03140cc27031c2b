"""The chosen-path search of Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity
Join" (2018), on MinHash signatures.

Each run starts with all sets in one bucket. Seeded by its path, a bucket samples ``1 / threshold``
signature positions on average and assigns each set to a child bucket for its token at each of
them. Small buckets are compared by brute force on 512-bit sketches. Large buckets are split again,
unless their sets are too similar for splitting to separate them. Runs are added until a pair
exactly at the threshold survives to the deepest level with the target probability.

The output is spanning edges rather than all candidate pairs: fewer edges than sets per bucket.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit

from layerlake.llm import arrays
from layerlake.llm.batches import map_groups, sliced_udf
from layerlake.llm.columns import with_struct_fields
from layerlake.llm.grouping import materialize_lookup
from layerlake.llm.shingles import SIGNATURE_SIZE, pack_rows
from layerlake.operators.execution import scratch_table
from layerlake.operators.joins import LookupTable

_SKETCH_BITS = 4
# Splitting a large bucket costs a pass over its rows, so each pass descends several levels.
_LEVELS_PER_PASS = 4
_PROBE_SAMPLE_SIZE = 64
# A bucket is dense if its mean similarity reaches this fraction of the similarity threshold.
_DENSE_BUCKET_THRESHOLD = 0.85


def _binomial_pmf(match_prob: float) -> np.ndarray:
    """Return the probability of each possible number of matching positions in two signatures."""
    counts = np.arange(SIGNATURE_SIZE + 1)
    coefficients = np.array(
        [float(math.comb(SIGNATURE_SIZE, count)) for count in counts]
    )
    return (
        coefficients
        * match_prob**counts
        * (1 - match_prob) ** (SIGNATURE_SIZE - counts)
    )


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and target recall. Buckets of up to ``bucket_sets`` sets are small."""

    threshold: float = 0.8
    recall: float = 0.999
    bucket_sets: int = 256

    def __post_init__(self):
        if not (
            0.1 <= self.threshold <= 1
            and 0 < self.recall <= 0.99999
            and self.bucket_sets > 1
        ):
            raise ValueError(
                "Expected a threshold from 0.1 to 1, a recall below 1, and buckets."
            )

    def runs_needed(self, depth: int) -> int:
        """Return the runs needed to reach ``depth`` within half of the false-negative budget."""
        similarity = np.arange(SIGNATURE_SIZE + 1) / SIGNATURE_SIZE
        min_fanout, extra_prob = divmod(1 / self.threshold, 1)
        survival_prob = np.ones_like(similarity)
        for _ in range(depth):
            miss_prob = 1 - similarity * survival_prob
            survival_prob = 1 - miss_prob**min_fanout * (
                1 - extra_prob + extra_prob * miss_prob
            )
        weights, runs = _binomial_pmf(self.threshold), 1
        while weights @ (1 - survival_prob) ** runs > (1 - self.recall) / 2:
            runs += 1
        return runs

    def least_agreement(self) -> int:
        """Return the minimum sketch match count, using the other half of the false-negative budget."""
        match_prob = self.threshold + (1 - self.threshold) / 2**_SKETCH_BITS
        return int(
            np.searchsorted(np.cumsum(_binomial_pmf(match_prob)), (1 - self.recall) / 2)
        )


def _matrix(packed: pa.Array, dtype: np.typing.DTypeLike = np.uint32) -> np.ndarray:
    return arrays.unpack(packed, dtype)[0].reshape(len(packed), -1)


def _build_sketches(tokens: np.ndarray) -> pa.Array:
    """Hash each token to four bits and pack them as four bit planes."""
    hashes = arrays.mix64(tokens).astype(np.uint8)
    planes = [np.packbits(hashes >> bit & 1, axis=1) for bit in range(_SKETCH_BITS)]
    return pack_rows(np.hstack(planes))


def _expand_paths(sets: DataFrame, threshold: float, levels: int) -> DataFrame:
    """Return each ``node`` with its ``sketch`` and its ``paths`` extended by ``levels`` levels."""

    def descend(packed: pa.Array, parents: pa.Array) -> pa.Array:
        tokens = _matrix(packed)
        path_hashes = parents.flatten().to_numpy().view(np.uint64)
        rows = np.repeat(np.arange(len(parents)), parents.value_lengths().to_numpy())
        for _ in range(levels):
            fanout = (1 / threshold + arrays.mix64(path_hashes) / 2**64).astype(
                np.int64
            )
            rows = np.repeat(rows, fanout)
            draws = arrays.mix64(
                np.repeat(path_hashes, fanout)
                + arrays.concat_ranges(1, fanout).view(np.uint64)
            )
            path_hashes = arrays.mix64(draws + tokens[rows, draws % SIGNATURE_SIZE])
        paths = arrays.to_list_array(path_hashes.view(np.int64), rows, len(packed))
        return arrays.to_struct_array(sketch=_build_sketches(tokens), paths=paths)

    expanded = sliced_udf(lambda: descend, "sketch binary, paths array<long>")(
        "signature", "paths"
    )
    return with_struct_fields(sets, expanded).select("node", "sketch", "paths")


def _count_sketch_matches(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the matching positions for each pair of sketches indexed by ``left`` and ``right``."""
    planes = np.hsplit(
        sketches.take(left, axis=0) ^ sketches.take(right, axis=0), _SKETCH_BITS
    )
    return SIGNATURE_SIZE - sum(np.bitwise_count(reduce(np.bitwise_or, planes)).T)


def _brute_force_edges(
    members: DataFrame, sketches_df: DataFrame, min_matches: int
) -> DataFrame:
    """Return spanning edges that connect the pairs with matching sketches in each bucket."""

    def find_spanning_edges(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[Sequence]:
        sketches = _matrix(batch["sketch"], np.uint64)
        nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
        bucket_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        roots = np.arange(len(nodes))
        rows = np.arange(len(batch))
        gap = 1
        # Compare each row with the one ``gap`` rows ahead in its bucket, unless already connected.
        while len(rows := rows[rows + gap < offsets[bucket_ids[rows] + 1]]):
            left = rows[roots[node_idx[rows]] != roots[node_idx[rows + gap]]]
            left = left[
                _count_sketch_matches(sketches, left, left + gap) >= min_matches
            ]
            roots = arrays.union_components(roots, node_idx[left], node_idx[left + gap])
            if gap.bit_count() == 1:
                is_disjoint = roots[node_idx] != roots[node_idx[offsets[bucket_ids]]]
                rows = rows[np.bincount(bucket_ids, is_disjoint)[bucket_ids[rows]] > 0]
            gap += 1
        has_parent = roots != np.arange(len(nodes))
        yield nodes[has_parent], nodes[roots[has_parent]]

    # Most buckets are singletons. Drop them before the sketch join makes rows six times as wide.
    size = F.count("*").over(Window.partitionBy("path")).alias("size")
    candidates = members.select("path", "node", size).filter("size > 1").drop("size")
    return map_groups(
        candidates.join(sketches_df.hint("merge"), "node"),
        ["path"],
        find_spanning_edges,
        "a long, b long",
    )


def _classify_large_buckets(
    members: DataFrame, large_buckets: LookupTable, threshold: float
) -> DataFrame:
    """Return each large bucket's ``path``, ``hub`` and a ``dense`` flag for high mean similarity.

    Similarity is estimated from a sample. It only guides the search: no pair is lost either way.
    """

    def estimate_similarities(samples: pa.Array) -> pa.Array:
        def mean_similarity(packed: pa.Array) -> float:
            matches = _count_sketch_matches(
                _matrix(packed, np.uint64), *np.triu_indices(len(packed), 1)
            )
            match_rate = matches.mean() / SIGNATURE_SIZE
            collision_prob = 2.0**-_SKETCH_BITS
            return (match_rate - collision_prob) / (1 - collision_prob)

        return pa.array(
            [mean_similarity(sample.values) for sample in samples], pa.float64()
        )

    is_sampled = (
        f"node = hub OR pmod(xxhash64(path, node), size) < {_PROBE_SAMPLE_SIZE}"
    )
    sampled = large_buckets.join(members, ["path"]).filter(is_sampled)
    samples = sampled.groupBy("path", "hub").agg(collect_list("sketch").alias("sample"))
    similarity = sliced_udf(lambda: estimate_similarities, "double")("sample")
    return samples.select(
        "path",
        "hub",
        (similarity >= _DENSE_BUCKET_THRESHOLD * threshold).alias("dense"),
    )


def _wave(sets: DataFrame, runs: range, config: SearchConfig) -> tuple[DataFrame, int]:
    """Execute a batch of runs together and return the edges found and the depth reached."""
    root_paths = lit(arrays.mix64(np.array(runs) + 1).view(np.int64).tolist()).cast(
        "array<long>"
    )
    sets = sets.withColumn("paths", root_paths)
    levels = 1
    depth = 0
    small_bucket_dfs, edge_dfs, pass_dfs = [], [], []
    while True:
        pass_dfs.append(scratch_table(_expand_paths(sets, config.threshold, levels)))
        members = pass_dfs[-1].selectExpr("explode(paths) AS path", "node", "sketch")
        depth, levels = depth + levels, _LEVELS_PER_PASS
        buckets = members.groupBy("path").agg(
            expr("count(*) size"), expr("min(node) hub")
        )
        large_buckets = materialize_lookup(
            buckets.filter(col("size") > config.bucket_sets)
        )
        if not large_buckets.stats["row_count"]:
            small_bucket_dfs.append(members.select("path", "node"))
            break

        classified = _classify_large_buckets(members, large_buckets, config.threshold)
        classified = materialize_lookup(classified, sparse="count_if(NOT dense)")
        routed = scratch_table(
            classified.join(members.drop("sketch"), ["path"], "left")
        )
        small_bucket_dfs.append(routed.filter("dense IS NULL").select("path", "node"))
        edge_dfs.append(routed.filter("dense").selectExpr("node AS a", "hub AS b"))
        if not classified.stats["sparse"]:
            break
        paths = (
            routed.filter("NOT dense")
            .groupBy("node")
            .agg(collect_list("path").alias("paths"))
        )
        sets = scratch_table(sets.drop("paths").join(paths.hint("merge"), "node"))
    sketches_df = pass_dfs[0].select("node", "sketch")
    small_bucket_edges = _brute_force_edges(
        reduce(DataFrame.union, small_bucket_dfs), sketches_df, config.least_agreement()
    )
    return reduce(DataFrame.union, edge_dfs, small_bucket_edges), depth


def find_candidate_edges(sets: DataFrame, config: SearchConfig) -> DataFrame:
    """Return edges ``(a, b)`` connecting each similar pair of ``sets`` with the target probability.

    ``sets`` must be a materialized table with a unique ``node`` and its ``signature``. The edges
    may include false positives, so they must be verified with an exact check.
    """
    edge_dfs = []
    runs_done = 0
    max_depth = 1 + 2 * _LEVELS_PER_PASS
    while runs_done < (runs_needed := config.runs_needed(max_depth)):
        edges, depth = _wave(
            sets.select("node", "signature"), range(runs_done, runs_needed), config
        )
        edge_dfs.append(edges)
        runs_done = runs_needed
        max_depth = max(max_depth, depth)
    # Most runs find the same edges. A set appears as ``a`` at most once per bucket it belongs to.
    return (
        reduce(DataFrame.union, edge_dfs)
        .repartition("a")
        .distinct()
        .sortWithinPartitions("a")
    )
