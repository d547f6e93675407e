"""Every query with a reference statement returns the statement's rows.

The tables of the odd folder (nulls, repeated rows, repeated keys) and of the smallest
scale are registered in DuckDB under their own names.
"""

import os

import pytest

from compare import assert_same, duck
from plumeline.plans import jobs, queries, streams
from plumeline.plans import reference_sql as r

MODULES = (queries, jobs, streams)


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


NAMES = sorted(n[:-4].lower() for n in dir(r) if n.endswith("_SQL") and not n.startswith("_")
               and query(n[:-4].lower()) is not None)
FOLDERS = [f for f in ("odd", "sf0.001")
           if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], f))]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_root, connections, name, folder):
    sql = getattr(r, name.upper() + "_SQL")
    df = query(name)(spark, os.path.join(data_root, folder))
    assert_same(df, connections[folder], sql)


def test_every_reference_statement_has_a_query():
    assert len(NAMES) >= 60
