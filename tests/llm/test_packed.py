"""Test packed aggregations and lookups against Python dictionaries."""

from collections import Counter

import numpy as np
import pytest

from layerlake.llm import packed
from layerlake.session import session_settings
from tests.comparing import create_df

# Cover the full int64 range, including both bounds, and put many keys in the same bucket.
KEYS = [
    *np.random.default_rng(0).integers(-(2**63), 2**63, 60).tolist(),
    -(2**63),
    2**63 - 1,
]
KEYS += range(-20, 20)


@pytest.fixture(params=[3, 10_000])
def batch_rows(spark, request):
    """Set the Arrow batch size so that batches either split a bucket or span many buckets."""
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": request.param}
    ):
        yield


def test_sum_by_key_is_exact_across_batch_boundaries(spark, batch_rows):
    def iter_key_values(batches):
        for batch in batches:
            yield batch["key"].to_numpy(), batch["value"].to_numpy()

    rows = [(key, 2**55 + i) for i, key in enumerate(KEYS * 5)]
    expected = Counter()
    for key, value in rows:
        expected[key] += value
    df = create_df(spark, rows, "key long, value long")
    assert sorted(packed.sum_by_key(df, iter_key_values, "long").collect()) == sorted(
        expected.items()
    )
    assert packed.sum_by_key(df.limit(0), iter_key_values, "long").count() == 0


def test_lookup_counts_each_occurrence_once_with_skewed_keys(
    spark, batch_rows, as_if_large
):
    values_by_key = {key: float(i + 1) for i, key in enumerate(KEYS) if i % 7}
    rows = [(KEYS[i % 30], KEYS[i::9] + [3] * i) for i in range(45)]
    rows += [(KEYS[31], []), (KEYS[32], [KEYS[0]])]
    expected = Counter()
    for owner, keys in rows:
        expected[owner] += sum(values_by_key.get(key, 0) for key in keys)
    key_lists_df = create_df(spark, rows, "owner long, keys array<long>")
    lookup_df = create_df(spark, list(values_by_key.items()), "key long, value double")
    assert (
        spark.range(1).toDF("bucket").selectExpr(packed._salts(key_lists_df)).first()[0]
        > 50
    )
    assert sorted(
        packed.sum_lookup_values(key_lists_df, lookup_df).collect()
    ) == sorted((+expected).items())
    assert packed.sum_lookup_values(key_lists_df, lookup_df.limit(0)).count() == 0
