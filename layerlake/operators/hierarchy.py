"""Traversal of ``parent`` hierarchies of any depth using pointer jumping.

In each pass, every record follows the current pointers a few times and stores the result as its
new pointer. The distance covered grows exponentially, so the number of passes is logarithmic in
the depth. Lists of ancestors or descendants are never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from layerlake.operators.execution import scratch_table
from layerlake.operators.joins import LookupTable


def _jumps_per_pass(pointers: LookupTable) -> int:
    """Return the jumps per pass. Broadcast joins share a stage; otherwise each jump shuffles."""
    return 7 if pointers.is_small else 1


def resolve_roots(records_df: DataFrame) -> DataFrame:
    """Return the ``root_code``, ``depth`` and ``state`` for each ``code``.

    The state is 'rooted', 'orphan' if the chain ends at a parent that does not exist, or 'cycle'
    if it never ends. Root and depth are null for 'cycle'.
    """
    links = LookupTable(records_df.select("code", "parent"))
    with_parent_df = links.join(
        links.rows,
        ["parent"],
        "left",
        lambda df: df.selectExpr("code AS parent", "1 AS depth"),
    )
    chains_df = with_parent_df.selectExpr(
        "code",
        "CASE WHEN parent IS NULL THEN 'rooted' WHEN depth IS NULL THEN 'orphan' END AS state",
        "if(depth = 1, parent, code) AS top",
        "bigint(coalesce(depth, 0)) AS depth",
    )

    def to_next_hop(df: DataFrame) -> DataFrame:
        return df.toDF("top", "next_state", "next_top", "next_depth")

    # Loop invariant: all chains shorter than ``span`` steps are resolved.
    span = 1
    while True:
        pointers = LookupTable(
            chains_df,
            scratch_table,
            unresolved="count_if(state IS NULL)",
            deepest=f"count_if(state IS NOT NULL AND depth = {span - 1})",
        )
        # Any longer acyclic chain must pass through a record at depth ``span - 1``.
        if not pointers.stats["unresolved"] or not pointers.stats["deepest"]:
            break
        chains_df = pointers.rows.filter("state IS NULL")
        jumps = _jumps_per_pass(pointers)
        for _ in range(jumps):
            chains_df = pointers.join(
                chains_df, ["top"], "left", to_next_hop
            ).selectExpr(
                "code",
                "next_state AS state",
                "next_top AS top",
                "depth + next_depth AS depth",
            )
        chains_df = chains_df.union(pointers.rows.filter("state IS NOT NULL"))
        span = span * (jumps + 1)
    return pointers.rows.selectExpr(
        "code",
        "coalesce(state, 'cycle') AS state",
        "if(state IS NULL, NULL, top) AS root_code",
        "int(if(state IS NULL, NULL, depth)) AS depth",
    )


def compute_subtree_totals(
    records_df: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Sum ``amount_cols`` over each ``code`` and all of its descendants.

    Each record is counted once, so all records in a cycle get the same totals.
    """
    base_df = scratch_table(records_df.select("code", "parent", *amount_cols))
    totals_df = _aggregate_descendants(base_df, amount_cols)
    acyclic_df = totals_df.filter("circle IS NULL").select("code", *amount_cols)
    cycles = LookupTable(
        totals_df.filter("circle IS NOT NULL").select("code", "circle")
    )
    if not cycles.stats["row_count"]:
        return acyclic_df

    # Sums do not converge within a cycle. Its correct total is the sum of its own records
    # plus the totals of the subtrees attached to it.
    children_df = cycles.join(
        base_df, ["parent"], view=lambda df: df.toDF("parent", "circle")
    )
    cycle_totals = LookupTable(
        cycles.join(base_df.drop("parent"), ["code"])
        .unionByName(children_df.select("code", "circle").join(acyclic_df, "code"))
        .groupBy("circle")
        .agg(*(expr(f"sum({name}) AS {name}") for name in amount_cols))
    )
    return acyclic_df.unionByName(
        cycle_totals.join(cycles.rows, ["circle"]).drop("circle")
    )


def _aggregate_descendants(
    records_df: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Return subtree totals, valid only outside cycles, and a cycle ID ``circle`` for the rest.

    Each record aggregates the descendants fewer than ``span`` steps below it: their sums, the
    maximum distance ``height``, and the minimum code with its distance, ``lowest``. ``top`` is the
    ancestor ``span`` steps up.
    """
    partial_totals_df = records_df.selectExpr(
        "code",
        "parent AS top",
        *amount_cols,
        "0L AS height",
        "struct(code, 0L AS steps) AS lowest",
    )
    span = 1
    while True:
        # Heights in a tree are contiguous, as are the distances to a component's minimum code.
        unconverged_sql = f"count_if(height = {span - 2} OR lowest.steps = {span - 1})"
        pointers = LookupTable(
            partial_totals_df, scratch_table, unsettled=unconverged_sql
        )
        if not pointers.stats["unsettled"]:
            cycle_id_sql = f"if(height = {span - 1}, lowest.code, NULL) AS circle"
            return pointers.rows.selectExpr("code", *amount_cols, cycle_id_sql)
        jumps = _jumps_per_pass(pointers)
        ancestors_df = pointers.rows.withColumnRenamed("code", "stop_0")
        for jump in range(1, jumps + 1):
            ancestors_df = pointers.join(
                ancestors_df, ["top"], "left", _to_ancestor_lookup
            ).selectExpr(
                "* EXCEPT (top, next_top)", f"top AS stop_{jump}", "next_top AS top"
            )
        ancestors_sql = ", ".join(f"stop_{jump}" for jump in range(jumps + 1))
        lowest_sql = f"struct(lowest.code, lowest.steps + jump * {span}L AS steps)"
        partial_totals_df = (
            ancestors_df.selectExpr(
                "*", f"posexplode(array({ancestors_sql})) AS (jump, code)"
            )
            .filter("code IS NOT NULL")
            .groupBy("code")
            .agg(
                expr("max(if(jump = 0, top, NULL)) AS top"),
                *(expr(f"sum({name}) AS {name}") for name in amount_cols),
                expr(f"max(height + jump * {span}L) AS height"),
                expr(f"min({lowest_sql}) AS lowest"),
                expr("min(jump) = 0 AS is_record"),
            )
            .filter("is_record")
            .drop("is_record")
        )
        span *= jumps + 1


def _to_ancestor_lookup(pointers: DataFrame) -> DataFrame:
    return (
        pointers.filter("top IS NOT NULL").select("code", "top").toDF("top", "next_top")
    )
