"""Each report with a reference statement equals it on the test tables."""

from __future__ import annotations

import pytest

from orderlens.operators import reference_sql, reference_sql_names
from orderlens.plans.catalog import REPORTS
from tests.compare import assert_same

NAMES = reference_sql_names()

# Reports whose result is legitimately empty on the shared tables; small
# built tables in their own tests give them rows.
MAY_BE_EMPTY = {"price_outliers"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    n = assert_same(REPORTS[name](spark, sf001), reference_sql(name), sf001)
    assert n > 0 or name in MAY_BE_EMPTY


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd, name):
    assert_same(REPORTS[name](spark, odd), reference_sql(name), odd)


def test_every_reference_has_a_report():
    assert set(NAMES) <= set(REPORTS)
