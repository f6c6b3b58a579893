"""Each query equals its reference SQL on the small and the odd tables."""

import pytest
from tests.oracle import assert_matches


def test_clean_payments_match_sql(spark, odd):
    from payguard.plans import common
    assert_matches(common.clean(spark, odd), odd, "clean_payments")
