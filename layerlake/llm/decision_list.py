"""Decision list learning by sequential covering, using only DataFrame aggregations.

Following Cohen's "Fast Effective Rule Induction" (1995), each rule is grown on two thirds of the
labelled rows by adding the condition with the highest FOIL gain, then pruned on the holdout third.
Rows covered by the rule are excluded from later iterations. Each step runs one aggregation over
all labelled rows and collects only the counts per candidate threshold.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from layerlake.functions.expressions import column, double_literal, quoted
from layerlake.operators.execution import scratch_table

# Candidate thresholds are multiples of a feature's bin width, up to this many on either side of 0.
_MAX_THRESHOLD_STEPS = 200


class Condition(NamedTuple):
    """A comparison of a feature with a threshold, using ``<`` or ``>=``."""

    feature: str
    operator: str
    threshold: float

    def sql(self) -> str:
        return (
            f"{quoted(self.feature)} {self.operator} {double_literal(self.threshold)}"
        )


def _conjunction_sql(conditions: Sequence[Condition]) -> str:
    return " AND ".join(condition.sql() for condition in conditions) or "true"


def _matches_all(conditions: Sequence[Condition]) -> Column:
    return expr(f"({_conjunction_sql(conditions)}) IS TRUE")


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. A null feature satisfies no condition."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    def sql(self) -> str:
        """Return a Spark SQL expression for the first matching rule's 1-based index, or null."""
        cases = (
            f"WHEN {_conjunction_sql(rule)} THEN {index}"
            for index, rule in enumerate(self.rules, 1)
        )
        return "\n".join(["CASE", *cases, "END"]) if self.rules else "CAST(NULL AS int)"


def _find_best_condition(
    df: DataFrame, bin_widths: Mapping[str, float]
) -> tuple[Condition | None, bool]:
    """Return the condition with the highest FOIL gain and whether it covers only positive rows.

    The condition is ``None`` if no candidate has a positive gain.
    """
    bins = (
        struct(
            lit(name),
            floor(
                least(
                    greatest(scaled, lit(-_MAX_THRESHOLD_STEPS)),
                    lit(_MAX_THRESHOLD_STEPS),
                )
            ),
        )
        for name, scaled in (
            (name, column(name) / width) for name, width in bin_widths.items()
        )
    )
    non_null_bins = (
        when(column(name).isNotNull(), bin_col)
        for name, bin_col in zip(bin_widths, bins)
    )
    binned_df = df.select(
        "target", inline(array(*non_null_bins)).alias("feature", "bin")
    )
    histogram_df = (
        binned_df.dropna().groupBy("feature", "bin").agg(count_if("target"), count("*"))
    )

    best_split, best_gain = (None, False), 0.0
    for feature, histogram in groupby(
        sorted(histogram_df.collect()), key=lambda row: row.feature
    ):
        _, bin_ids, positive_counts, row_counts = zip(*histogram)
        total_positives = sum(positive_counts)
        total_rows = sum(row_counts)
        positives_below = rows_below = 0
        for bin_id, next_bin_id, bin_positives, bin_rows in zip(
            bin_ids, bin_ids[1:], positive_counts, row_counts
        ):
            positives_below = positives_below + bin_positives
            rows_below = rows_below + bin_rows
            # Split at the midpoint between non-empty bins to maximise the margin.
            threshold = round((bin_id + next_bin_id + 1) // 2 * bin_widths[feature], 12)
            splits = {
                "<": (positives_below, rows_below),
                ">=": (total_positives - positives_below, total_rows - rows_below),
            }
            for operator, (true_positives, covered) in splits.items():
                gain = true_positives and true_positives * math.log2(
                    true_positives * total_rows / (covered * total_positives)
                )
                if gain > best_gain:
                    best_split = (
                        Condition(feature, operator, threshold),
                        true_positives == covered,
                    )
                    best_gain = gain
    return best_split


def _grow_rule(
    train_df: DataFrame, bin_widths: Mapping[str, float], max_conditions: int
) -> list[Condition]:
    conditions, is_pure = [], False
    while not is_pure and len(conditions) < max_conditions:
        condition, is_pure = _find_best_condition(
            train_df.filter(_matches_all(conditions)), bin_widths
        )
        if condition is None:
            break
        conditions.append(condition)
    return conditions


def _prune_rule(
    holdout_df: DataFrame, conditions: list[Condition], min_precision: float
) -> list[Condition]:
    """Return the rule prefix that maximises true positives minus false positives on the holdout.

    Returns an empty list if no prefix reaches ``min_precision`` with a positive score.
    """
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    counts = (
        struct(
            count_if(_matches_all(prefix) & col("target")),
            count_if(_matches_all(prefix)),
        )
        for prefix in prefixes
    )
    best_prefix, best_score = [], 0
    for prefix, (true_positives, covered) in zip(
        prefixes, holdout_df.agg(*counts).first()
    ):
        if (
            true_positives >= min_precision * covered
            and 2 * true_positives - covered > best_score
        ):
            best_prefix = prefix
            best_score = 2 * true_positives - covered
    return best_prefix


def learn_decision_list(
    df: DataFrame,
    target: Column,
    bin_widths: Mapping[str, float],
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that match the rows where ``target`` is true.

    ``bin_widths`` maps each numeric feature to the spacing between its candidate thresholds.
    Training stops at the first rule whose precision on the holdout third is below
    ``min_precision``. Rows with a null target are ignored. Ties are broken by feature name, then
    the lower threshold, then the shorter rule. The list is empty unless both classes are present.
    """
    if {"target", "held_back"} & {name.lower() for name in bin_widths}:
        raise ValueError("A feature cannot be called target or held_back.")
    features = [column(name).cast("double").alias(name) for name in bin_widths]
    is_holdout = pmod(xxhash64(*map(column, bin_widths)), lit(3)) == 0
    labelled_df = df.select(
        *features, target.alias("target"), is_holdout.alias("held_back")
    )
    labelled_df = scratch_table(labelled_df.filter("target IS NOT NULL"))
    rules = []
    while len(rules) < max_rules:
        uncovered_df = reduce(
            DataFrame.where, (~_matches_all(rule) for rule in rules), labelled_df
        )
        unpruned_rule = _grow_rule(
            uncovered_df.filter("NOT held_back"), bin_widths, max_conditions
        )
        rule = unpruned_rule and _prune_rule(
            uncovered_df.filter("held_back"), unpruned_rule, min_precision
        )
        if not rule:
            break
        rules.append(tuple(rule))
    return DecisionList(tuple(rules))
