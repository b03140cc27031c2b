"""N-gram Jaccard similarity self-join and near-duplicate removal.

Documents with identical shingle sets are collapsed into one node with a count. The chosen-path
search (``chosen_path``) connects candidate pairs into groups, and the links within each group are
then verified against the full sets (``find_exact_links``), so there are no false positives.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from layerlake.llm import arrays
from layerlake.llm.batches import sliced_udf
from layerlake.llm.chosen_path import SearchConfig, find_candidate_edges
from layerlake.llm.columns import unique_column_name, with_struct_fields
from layerlake.llm.exact_links import SET_OVERHEAD, VerificationConfig, find_exact_links
from layerlake.llm.grouping import (
    KEY_COLUMNS,
    NULL_ID_SENTINEL,
    join_results,
    connected_components,
    select_keyed_texts,
    materialize_lookup,
    with_group_aggregates,
)
from layerlake.llm.shingles import pack_rows, build_shingle_sets, minhash_signatures
from layerlake.operators.execution import materialize_with_metrics, scratch_table
from layerlake.operators.joins import salted_join

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def _compute_signatures(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's key with its shingle set's size, 128-bit digest and MinHash signature."""

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, shingle_words)
        return arrays.to_struct_array(
            size=np.diff(offsets),
            digest_high=arrays.row_sums(shingles, offsets).view(np.int64),
            digest_low=arrays.row_sums(arrays.mix64(shingles), offsets).view(np.int64),
            signature=pack_rows(minhash_signatures(shingles, offsets)),
        )

    result_type = "size long, digest_high long, digest_low long, signature binary"
    signatures_df = with_struct_fields(
        texts_df, sliced_udf(lambda: compute_batch_signatures, result_type)("text")
    )
    return scratch_table(signatures_df.drop("text"))


def _cluster_linked_sets(
    texts_df: DataFrame,
    sets_df: DataFrame,
    search: SearchConfig,
    verification: VerificationConfig,
) -> DataFrame:
    """Return each linked shingle set with its ``links`` count and the ``leader`` of its class."""
    groups_df = connected_components(
        find_candidate_edges(sets_df, search)
    ).withColumnRenamed("root", "group")
    members_df = scratch_table(
        sets_df.select("node", "size", "copies", "first").join(groups_df, "node")
    )
    num_blocks = expr(
        f"ceil(sum(size + {SET_OVERHEAD}) / {verification.block_load}) AS blocks"
    )
    large_groups = materialize_lookup(
        members_df.groupBy("group").agg(num_blocks).filter("blocks > 1")
    )
    candidates = large_groups.join(members_df, ["group"], "left").fillna({"blocks": 1})
    candidates = materialize_lookup(candidates.select("*", "first.*").drop("first"))
    candidate_texts_df, stats = materialize_with_metrics(
        candidates.join(texts_df, KEY_COLUMNS).drop(*KEY_COLUMNS),
        scratch_table,
        texts="count(*)",
    )
    if stats["texts"] > candidates.stats["row_count"]:
        # Duplicate input rows fanned out the join, so deduplicate the result.
        candidate_texts_df = scratch_table(candidate_texts_df.distinct())
    links_df = find_exact_links(
        candidate_texts_df, verification, any_large=large_groups.stats["row_count"] > 0
    )
    links_df = scratch_table(
        links_df.groupBy("node", "root").agg(F.sum("links").alias("links"))
    )

    classes_df = connected_components(links_df.selectExpr("node AS a", "root AS b"))
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = scratch_table(
        classes_df.join(link_counts_df, "node").join(members_df, "node")
    )
    with_leader_df = with_group_aggregates(
        linked_df, "root", "node", leader="min(first)"
    )
    return with_leader_df.select("node", "links", "leader")


def _assign_classes(
    texts_df: DataFrame,
    search: SearchConfig,
    shingle_words: int,
    block_load: int,
    counted: bool,
) -> DataFrame:
    """Return each row's key, ``n_links``, and ``leader`` (the smallest key in its class).

    If ``counted`` is false, ``n_links`` only indicates whether the row has any links.
    """
    threshold = Fraction(search.threshold).limit_denominator()
    verification = VerificationConfig(threshold, shingle_words, block_load, counted)
    signatures_df = _compute_signatures(texts_df, shingle_words)
    sets_df = signatures_df.filter("size > 0").groupBy(*_DIGEST_COLUMNS, "size")
    sets_df = sets_df.agg(
        count("*").alias("copies"),
        F.min(struct(*KEY_COLUMNS)).alias("first"),
        any_value("signature").alias("signature"),
    )
    sets_df = scratch_table(sets_df.withColumn("node", monotonically_increasing_id()))
    linked_df = _cluster_linked_sets(texts_df, sets_df, search, verification)
    assignments_df = sets_df.join(linked_df.hint("merge"), "node", "left").selectExpr(
        *_DIGEST_COLUMNS,
        "copies - 1 + zeroifnull(links) AS n_links",
        "coalesce(leader, first) AS leader",
    )
    digests_df = signatures_df.select(*KEY_COLUMNS, *_DIGEST_COLUMNS)
    return salted_join(
        digests_df, assignments_df.filter("n_links > 0"), _DIGEST_COLUMNS, "left"
    ).select(
        *KEY_COLUMNS,
        zeroifnull("n_links").alias("n_links"),
        coalesce("leader", struct(*KEY_COLUMNS)).alias("leader"),
    )


def jaccard_classes(
    docs: DataFrame,
    search: SearchConfig = SearchConfig(),
    shingle_words: int = 5,
    block_load: int = 2**18,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return each row's id, ``class_id`` and ``n_links``.

    Two rows are linked if the Jaccard similarity of their word shingle sets is at least the search
    threshold. ``n_links`` counts the other rows linked to this one, including identical texts and
    duplicate rows. ``class_id`` is the smallest id in the row's connected component, and is null
    only if all ids in the component are null. A pair exactly at the threshold is found with the
    configured recall; more similar pairs are found with higher probability.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A text with
    fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words have
    no links. Each task compares blocks of about ``block_load`` shingles, which does not affect results.
    """
    texts_df = select_keyed_texts(docs, id_col, text_col)
    classes_df = _assign_classes(
        texts_df, search, shingle_words, block_load, counted=True
    )
    return classes_df.select(
        nullif("id", lit(NULL_ID_SENTINEL)).alias(id_col),
        nullif("leader.id", lit(NULL_ID_SENTINEL)).alias("class_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: SearchConfig = SearchConfig(),
    shingle_words: int = 5,
    block_load: int = 2**18,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each class of ``jaccard_classes``.

    Null ids sort last. Ties are broken by a hash of the text, then of the whole row, so exact
    duplicate rows are reduced to one. Rows without words are always kept.
    """
    texts_df = select_keyed_texts(docs, id_col, text_col)
    classes_df = _assign_classes(
        texts_df, search, shingle_words, block_load, counted=False
    )
    is_leader = (struct(*KEY_COLUMNS) == col("leader")).alias("leads")
    duplicates = (
        classes_df.filter("n_links > 0").groupBy(*KEY_COLUMNS, is_leader).count()
    )
    duplicates = duplicates.filter("NOT leads OR count > 1").drop("count")
    duplicates = materialize_lookup(duplicates, repeated_leaders="count_if(leads)")

    flag_col = unique_column_name(docs, "surplus")
    flagged_df = join_results(docs, duplicates, flag_col, id_col, text_col)
    is_leader = col(f"{flag_col}.leads")
    unique_df = flagged_df.filter(is_leader.isNull()).drop(flag_col)
    if not duplicates.stats["repeated_leaders"]:
        return unique_df
    tied_leaders_df = flagged_df.filter(is_leader).drop(flag_col)
    tied_leaders_df = select_keyed_texts(
        tied_leaders_df, id_col, text_col, struct("*").alias("row")
    )
    min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unique_df.union(
        tied_leaders_df.groupBy(*KEY_COLUMNS).agg(min_hash_row).select("row.*")
    )
