"""Fingerprint laws, cardinality bounds and profile edge cases."""

from pyspark.sql import functions as F

from lakecheck.operators.profile import fingerprint, null_profile


def digest(df):
    return fingerprint(df, "t").collect()[0].fingerprint


def test_fingerprint_laws(spark):
    base = spark.createDataFrame([(1, "a", 2.0), (2, "b", None), (2, "b", None)], "id int, s string, x double")
    d = digest(base)
    assert digest(base.repartition(5)) == d
    assert digest(base.orderBy(F.desc("id"))) == d
    changed = spark.createDataFrame([(1, "a", 2.5), (2, "b", None), (2, "b", None)], "id int, s string, x double")
    assert digest(changed) != d
    nulled = spark.createDataFrame([(1, None, 2.0), (2, "b", None), (2, "b", None)], "id int, s string, x double")
    assert digest(nulled) != d
    one_copy = spark.createDataFrame([(1, "a", 2.0), (2, "b", None)], "id int, s string, x double")
    assert digest(one_copy) != d


def test_fingerprint_detects_swapped_values_between_columns(spark):
    a = spark.createDataFrame([("x", "y")], "p string, q string")
    b = spark.createDataFrame([("y", "x")], "p string, q string")
    assert digest(a) != digest(b)


def test_null_profile_counts_nan_as_missing_but_not_blank_text(spark):
    df = spark.createDataFrame([(None, " "), (float("nan"), ""), (1.0, None)], "x double, s string")
    got = {r.column_name: (r.rows, r.missing) for r in null_profile(df, "t").collect()}
    assert got == {"x": (3, 2), "s": (3, 1)}


def test_null_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "x double")
    r = null_profile(df, "t").collect()[0]
    assert (r.rows, r.missing, r.complete_share) == (0, 0, None)


def test_approx_cardinality_within_bound(spark, data_dir):
    from lakecheck.plans.profiles import CARDINALITY_COLUMNS, approx_key_cardinality
    from lakecheck.sources.tables import read_raw

    for folder in ("sf0.01", "odd"):
        raw_dir = str(data_dir / folder)
        got = {(r.dataset, r.column_name): r for r in approx_key_cardinality(spark, raw_dir).collect()}
        for dataset, cols in CARDINALITY_COLUMNS:
            df = read_raw(spark, raw_dir, dataset)
            for c in cols:
                exact = df.select(c).dropna().distinct().count()
                r = got[(dataset, c)]
                assert r.approx_distinct <= r.non_null
                assert abs(r.approx_distinct - exact) <= 0.05 * exact
