"""Property tests: checks equal brute-force Python on random small tables with NULLs and repeats."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dqlens.operators import checks as C
from dqlens.plans import reports as R

values = st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=6)), max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values)
def test_unique_matches_counter(spark, ids):
    df = spark.createDataFrame([(v,) for v in ids], "id long")
    got = {r.id: r.n_records for r in C.check_unique(df, "id").collect()}
    want = {k: n for k, n in Counter(v for v in ids if v is not None).items() if n > 1}
    assert got == want


@SETTINGS
@given(values, st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=6)), max_size=4))
def test_accepted_numbers_match_brute_force(spark, column, accepted):
    df = spark.createDataFrame([(v,) for v in column], "n long")
    got = {r.n: r.n_records for r in C.check_accepted_values(df, "n", accepted).collect()}
    allowed = {a for a in accepted if a is not None}
    want = Counter(v for v in column if v is not None and v not in allowed)
    assert got == dict(want)


@SETTINGS
@given(values, values)
def test_relationships_match_brute_force(spark, child, parent):
    c = spark.createDataFrame([(i, v) for i, v in enumerate(child)], "row long, k long")
    p = spark.createDataFrame([(v,) for v in parent], "k long")
    got = sorted(r.row for r in C.check_relationships(c, "k", p, "k").collect())
    keys = {v for v in parent if v is not None}
    assert got == [i for i, v in enumerate(child) if v is not None and v not in keys]


def test_coverage_overview_of_empty_history_has_no_row(spark):
    empty = spark.createDataFrame(
        [], "check_timestamp timestamp_ntz, run_id string, table_name string, coverage_pct double, test_to_column_ratio double"
    )
    assert R.coverage_overview(empty).count() == 0
    assert R.coverage_trend(empty, "2024-03-10 00:00:00").count() == 0
