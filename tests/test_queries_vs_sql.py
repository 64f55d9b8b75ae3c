"""Every query that has a DuckDB statement of its result must match it, on
the small tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_frames_match, duck
from ventaflow.plans import audit, common, consolidated, direct, purchases, selections, street
from ventaflow.streaming import ingest, totals

MODULES = (common, purchases, street, direct, consolidated, selections, audit, ingest, totals)


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn_name = name[: -len("_SQL")].lower()
                fn = getattr(mod, fn_name, None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, name), id=fn_name))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize(("query", "sql"), _pairs())
def test_query_matches_sql(spark, data_root, folder_name, query, sql):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    actual = query(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    assert_frames_match(actual, expected)
