"""Jobs over the whole tables also take nulls, repeated rows and repeated keys."""

import pytest

from payguard.plans import common, state_jobs


def test_every_account_has_one_profile(spark, odd):
    rows = state_jobs.account_profile(spark, odd)
    assert rows.count() == common.accounts(spark, odd).count() == rows.select("account_id").distinct().count()
