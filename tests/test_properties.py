"""Properties on random small tables (made up for the test), against brute-force answers."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakecheck.operators.checks import foreign_key_counts
from lakecheck.operators.repair import keep_first

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=4))
rows = st.lists(st.tuples(keys, st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
                min_size=0, max_size=25)


def _sort_key(row):
    return tuple((v is not None, v) for v in row)


@SETTINGS
@given(data=rows)
def test_keep_first_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "k int, t int, v string")
    got = sorted((tuple(r) for r in keep_first(df, ["k"], ["t"]).collect()), key=_sort_key)
    best = {}
    for k, t, v in data:
        cand = (t, (v is not None, v))
        if k not in best or cand < best[k][0]:
            best[k] = (cand, (k, t, v))
    expected = sorted((row for _, row in best.values()), key=_sort_key)
    assert got == expected


@SETTINGS
@given(child=st.lists(keys, max_size=25), parent=st.lists(keys, max_size=10), skip=st.booleans())
def test_foreign_key_counts_match_brute_force(spark, child, parent, skip):
    c = spark.createDataFrame([(k,) for k in child], "k int")
    p = spark.createDataFrame([(k,) for k in parent], "k int")
    got = foreign_key_counts(c, ["k"], p, ["k"], skip_null_keys=skip).collect()[0]
    scope = [k for k in child if not (skip and k is None)]
    parents = set(parent)
    assert got.child_rows == len(scope)
    assert got.orphan_rows == sum(1 for k in scope if k not in parents)
