"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from dqlens import jobs
from tests.compare import diff, duck_rows, sql_names, sql_text
from tests.conftest import data_dir

NAMES = sql_names()


def test_every_reference_sql_has_a_job():
    assert NAMES and all(hasattr(jobs, n) for n in NAMES)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, out_dir, name, tables):
    folder = data_dir(tables)
    fn = getattr(jobs, name)
    kwargs = {"out_dir": out_dir} if "out_dir" in fn.__code__.co_varnames else {}
    result = fn(spark, folder, **kwargs)
    cols, rows = duck_rows(folder, sql_text(name))
    problem = diff(result.columns, result.collect(), cols, rows)
    assert problem is None, problem
