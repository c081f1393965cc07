"""Differences between copies of a table, against a plain comparison."""

import uuid
from collections import Counter

import pytest

from lakecheck.model import PRIMARY_KEYS
from lakecheck.operators.replicas import differences, differing_ranges, range_fingerprints, range_width
from lakecheck.plans.defects import corrupt_layer
from lakecheck.plans.replicas import compare_layers
from lakecheck.session import output_dir
from lakecheck.sources.tables import read_raw_layer


def plain(left, right, columns, key):
    """By key: rows on each side and the columns with other values."""
    sides = [{}, {}]
    for side, rows in zip(sides, (left, right)):
        for r in rows:
            side.setdefault(r[columns.index(key)], []).append(tuple(map(repr, r)))
    out = {}
    for k in set(sides[0]) | set(sides[1]):
        a, b = (s.get(k, []) for s in sides)
        if Counter(a) != Counter(b):
            out[k] = (len(a), len(b), [c for i, c in sorted(enumerate(columns), key=lambda x: x[1]) if {r[i] for r in a} != {r[i] for r in b}])
    return out


@pytest.mark.parametrize("width", [1, 8, 1024])
def test_changed_lost_added_and_repeated_rows(spark, width):
    nan = float("nan")
    rows = [(i, f"t{i}", float(i)) for i in range(-20, 60)] + [(None, "x", 1.0), (7, "t7", 7.0), (8, None, nan)]
    other = [r for r in rows if r[0] != 30] + [(7, "t7", 7.0), (99, "new", nan), (None, None, 1.0)]
    other[3] = (other[3][0], "T" + other[3][1][1:], 5.0)
    schema = "id bigint, name string, amount double"
    a, b = spark.createDataFrame(rows, schema).repartition(3), spark.createDataFrame(other, schema).repartition(5)

    def compare(a, b):
        ranges = differing_ranges(range_fingerprints(a, "id", width), range_fingerprints(b, "id", width))
        return {r[0]: tuple(r)[1:] for r in differences(a, b, "id", ranges, width).collect()}

    assert compare(a, b) == plain(rows, other, a.columns, "id")
    assert compare(b, a) == {k: (y, x, c) for k, (x, y, c) in compare(a, b).items()}
    assert compare(a, a.repartition(2)) == {}


def test_one_changed_value_leaves_one_range(spark):
    df = spark.range(100_000).selectExpr("id * 700 + 5000000000000 AS id", "id % 7 AS v")
    width = range_width(df, "id")
    stored = range_fingerprints(df, "id", width)
    assert 10 <= stored.count() <= 100
    changed = range_fingerprints(df.selectExpr("id", "IF(id = 5000000007000, 9, v) AS v"), "id", width)
    assert differing_ranges(stored, changed).count() == 1
    assert range_width(df.limit(0), "id") == 1


def test_layers_with_defects(spark, data_dir):
    original = read_raw_layer(spark, str(data_dir / "odd"))
    replica = corrupt_layer(original)[0]
    got = {}
    for r in compare_layers(original, replica, f"{output_dir(spark)}/{uuid.uuid4().hex}").collect():
        got.setdefault(r.dataset, {})[r.record_key] = tuple(r)[2:]
    want = {n: plain(original[n].collect(), replica[n].collect(), original[n].columns, PRIMARY_KEYS[n]) for n in original}
    assert got == {n: found for n, found in want.items() if found}
