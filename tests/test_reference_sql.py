"""Every query against its reference SQL, on tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from compare import compare, duck
from pitwall import entrypoints
from pitwall.plans.reference_sql import available, reference_sql


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, odd_dir, con, name):
    job = getattr(entrypoints, name)
    ok, detail = compare(job(spark, odd_dir), reference_sql(name), con)
    assert ok, detail
