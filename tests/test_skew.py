"""Skew handling."""

from collections import Counter

import pytest

from jobscope.operators import joins


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    # one key holds most rows, a few keys are rare, some keys are NULL or unmatched
    big = spark.createDataFrame([(i, 7 if i % 3 else (i % 11 if i % 5 else None)) for i in range(3000)],
                                "row long, key long")
    small = spark.createDataFrame([(7, "a"), (7, "b"), (1, "c"), (2, "d"), (99, "e")], "key long, tag string")
    assert 7 in joins.hot_keys(big, "key", 0.1)
    salted = Counter(tuple(r) for r in joins.salted_join(big, small, "key", how=how, salts=8)
                     .select("row", "key", "tag").collect())
    plain = Counter(tuple(r) for r in big.join(small, "key", how).select("row", "key", "tag").collect())
    assert salted == plain


def test_salts_follow_the_exact_share_of_a_key(spark):
    rows = spark.createDataFrame([(7 if i % 2 else 8 if i % 10 == 0 else -i,) for i in range(4000)] + [(None,)] * 1000, "key long")
    assert joins.salts_per_key(rows, "key", 0.05, salts=100) == {7: 40, 8: 8}
    assert joins.salts_per_key(rows.limit(0), "key") == {}
