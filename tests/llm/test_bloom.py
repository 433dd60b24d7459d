"""Test that the Bloom filter has no false negatives, even when saturated."""

import pytest

from quayside.llm.bloom import apply_bloom_filter
from quayside.session import create_local_df
from tests.support import to_multiset

ROWS = [(n, str(n % 7), -n) for n in range(-10_000, 10_000)] + [
    (None, "0", 1),
    (0, None, 2),
] * 2
LOOKUP_ROWS = ROWS[:-4:20] + ROWS[-4:]


def passing(spark, wanted, **options):
    df = create_local_df(spark, ROWS, "id long, kind string, bits long")
    keys_df = create_local_df(
        spark, [row[:2] for row in wanted], "id long, kind string"
    )
    return to_multiset(apply_bloom_filter(df, keys_df, **options))


@pytest.mark.parametrize("max_slots", [1, 40, 1 << 20])
def test_matching_rows_are_not_dropped_or_duplicated(spark, max_slots):
    assert (
        to_multiset(LOOKUP_ROWS)
        <= passing(spark, LOOKUP_ROWS, max_slots=max_slots)
        <= to_multiset(ROWS)
    )


def test_false_positive_rate_is_low(spark):
    assert (passing(spark, LOOKUP_ROWS) - to_multiset(LOOKUP_ROWS)).total() < len(
        ROWS
    ) / 100
    assert not passing(spark, [])
