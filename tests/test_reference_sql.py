"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import os

import pytest

from mdsync import jobs
from mdsync.operators.sql import reference_sql

from tests.compare import assert_same, duck
from tests.conftest import data_root
from tests.keys import duplicate_keys

SQL = reference_sql()


def _dirs():
    root = os.environ.get("TEST_DATA_DIR", "")
    out = ["sf0.01"]
    if root and os.path.isdir(os.path.join(root, "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("where", _dirs())
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, where):
    data_dir = os.path.normpath(os.path.join(data_root(), where))
    df = getattr(jobs, name)(spark, data_dir).persist()
    assert_same(df, duck(data_dir), SQL[name])
    try:
        assert duplicate_keys(df, name) == 0
    finally:
        df.unpersist()
