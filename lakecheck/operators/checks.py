"""Data-quality checks as small specs, evaluated by Spark as few jobs as possible.

A :class:`Check` names a rule, a severity and how to evaluate it. :func:`run_checks`
turns a list of checks on one table into a results DataFrame with one row per check:

* every row-predicate check of the table (not-null, accepted values, positivity,
  completeness, not-in-future, value constraints, row count) becomes two
  ``count_if`` columns of ONE fused aggregate, so adding such checks adds no scan;
* each uniqueness check groups once by its key (partial aggregation first, so a hot
  key is combined map-side before the shuffle);
* each foreign-key check pre-aggregates the child keys, then left-joins them to the
  distinct parent keys on null-safe equality; duplicate parents cannot multiply
  rows and a hot child key travels as one row;
* schema checks read only ``df.schema``.

A check whose columns do not resolve becomes a FAIL row with observed value
``exception`` and failed_rows 0, and the other checks still run.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.columns import in_set, missing, present, share, simple_type_name, truth

RESULT_COLUMNS = (
    "dataset",
    "rule",
    "status",
    "severity",
    "observed_num",
    "failed_rows",
    "observed_value",
    "threshold",
    "detail",
)
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("observed_num", T.DoubleType()),
        T.StructField("failed_rows", T.LongType()),
        T.StructField("observed_value", T.StringType()),
        T.StructField("threshold", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)
SEVERITIES = ("critical", "error", "warning")

# How a row check turns its counts into a status and an observed number.
#   zero         PASS iff no row failed; observed = unfailed share, rounded, 0.0 when empty
#   rounded_min  PASS iff the rounded unfailed share reaches ``minimum`` (empty fails)
#   share_min    PASS iff the unrounded unfailed share reaches ``minimum``; observed unrounded
#   share_eq     PASS iff the unrounded unfailed share equals ``minimum``; observed unrounded
#   count_zero   PASS iff no row failed; observed = number of failed rows
ROW_MODES = ("zero", "rounded_min", "share_min", "share_eq", "count_zero")

# A predicate builder gets the table and returns a boolean Column, or the same as
# Spark SQL text (cheaper to build: one expression instead of many Column calls).
Predicate = Callable[[DataFrame], "Column | str"]


@dataclass(frozen=True)
class Check:
    """One quality rule on one table. Build it with the constructors below."""

    rule: str
    severity: str
    kind: str  # rows | row_count | unique | foreign_key | schema | column_set
    threshold: str = ""
    detail_label: str = "failed_rows"
    fail: Predicate | None = None
    scope: Predicate | None = None
    mode: str = "zero"
    minimum: float | None = None
    maximum: float | None = None
    keys: tuple[str, ...] = ()
    observe: str = "distinct"  # unique checks: distinct | surplus
    parent: DataFrame | None = field(default=None, compare=False)
    parent_keys: tuple[str, ...] = ()
    skip_null_keys: bool = False
    drop_when_empty: bool = False
    expected: tuple[tuple[str, str], ...] = ()

    def __post_init__(self) -> None:
        if self.mode not in ROW_MODES:
            raise ValueError(f"unknown mode {self.mode!r}")


# ---------------------------------------------------------------------------
# Constructors
# ---------------------------------------------------------------------------


def _py_text(value) -> str:
    return str(value)


def quote(column: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def missing_sql(df: DataFrame, column: str) -> str:
    """SQL for "null, or NaN on a floating column"."""
    q = quote(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        return f"({q} IS NULL OR isnan({q}))"
    return f"({q} IS NULL)"


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, bool):
        return "true" if value else "false"
    return repr(value)


def not_null(column: str, severity: str = "critical", rule: str | None = None, mode: str = "zero") -> Check:
    """Fails on any missing value (null, or NaN on floating columns)."""
    return Check(
        rule=rule or f"{column}_not_null",
        severity=severity,
        kind="rows",
        threshold="1.0" if mode != "count_zero" else "0",
        detail_label="null_rows",
        fail=lambda df: missing_sql(df, column),
        mode=mode,
    )


def accepted_values(
    column: str,
    allowed: Sequence,
    severity: str = "error",
    rule: str | None = None,
    mode: str = "zero",
    minimum: float | None = None,
    normalise: Callable[[Column], Column] | None = None,
) -> Check:
    """Value must be exactly one of ``allowed``; null fails."""

    def fail(df: DataFrame) -> Column | str:
        if normalise is not None:
            return ~in_set(normalise(F.col(column)), allowed)
        values = ", ".join(_sql_literal(v) for v in allowed)
        return f"NOT coalesce({quote(column)} IN ({values}), false)"

    return Check(
        rule=rule or f"{column}_domain",
        severity=severity,
        kind="rows",
        threshold=_py_text(sorted(allowed)) if minimum is None else _py_text(minimum),
        detail_label="invalid_rows",
        fail=fail,
        mode=mode,
        minimum=minimum,
    )


def completeness(column: str, minimum: float = 0.99, severity: str = "warning", rule: str | None = None,
                 rounded: bool = True) -> Check:
    """Share of present values must reach ``minimum``; failed_rows counts missing values."""
    return Check(
        rule=rule or f"{column}_completeness",
        severity=severity,
        kind="rows",
        threshold=_py_text(minimum),
        detail_label="null_rows",
        fail=lambda df: missing_sql(df, column),
        mode="rounded_min" if rounded else "share_min",
        minimum=minimum,
    )


def positive(column: str, severity: str = "error", rule: str | None = None, scope: Predicate | None = None,
             mode: str = "zero", minimum: float | None = None) -> Check:
    """Missing, zero and negative values fail (within ``scope`` when given)."""
    return Check(
        rule=rule or f"{column}_positive",
        severity=severity,
        kind="rows",
        threshold="1.0" if minimum is None else _py_text(minimum),
        detail_label="non_positive_rows",
        fail=lambda df: f"({missing_sql(df, column)} OR coalesce({quote(column)} <= 0, false))",
        scope=scope,
        mode=mode,
        minimum=minimum,
    )


def _as_timestamp(df: DataFrame, column: str, fmt: str | None) -> str:
    data_type = df.schema[column].dataType
    q = quote(column)
    if isinstance(data_type, T.TimestampNTZType):
        return q
    if isinstance(data_type, T.StringType) and fmt:
        return f"try_to_timestamp({q}, {_sql_literal(fmt)})"
    return f"try_cast({q} AS TIMESTAMP_NTZ)"


def not_in_future(column: str, reference_time: str, severity: str = "critical", rule: str | None = None,
                  fmt: str | None = None, mode: str = "zero", minimum: float | None = None) -> Check:
    """Null, unparsable and later-than-reference values fail; equal passes."""

    def fail(df: DataFrame) -> str:
        t = _as_timestamp(df, column, fmt)
        return f"({t} IS NULL OR coalesce({t} > CAST({_sql_literal(reference_time)} AS TIMESTAMP_NTZ), false))"

    return Check(
        rule=rule or f"{column}_freshness",
        severity=severity,
        kind="rows",
        threshold="1.0" if minimum is None else _py_text(minimum),
        detail_label="future_or_invalid_rows",
        fail=fail,
        mode=mode,
        minimum=minimum,
    )


def constraint(column: str, condition: str, rule: str, severity: str = "error",
               scope: Predicate | None = None) -> Check:
    """A value condition written in SQL over ``value``; missing values are skipped.

    ``condition`` is any Spark SQL boolean expression in which ``value`` stands for
    the column, e.g. ``value > 0`` or ``value BETWEEN 0 AND 1``.
    """

    def fail(df: DataFrame) -> str:
        return f"(NOT {missing_sql(df, column)} AND NOT coalesce(({bind_value(condition, column)}), false))"

    return Check(
        rule=rule,
        severity=severity,
        kind="rows",
        threshold=condition,
        detail_label="violating_rows",
        fail=fail,
        scope=scope,
    )


def bind_value(condition: str, column: str) -> str:
    """``condition`` with the word ``value`` bound to ``column``."""
    return re.sub(r"\bvalue\b", f"`{column}`", condition)


def predicate(rule: str, fail: Predicate, severity: str = "error", scope: Predicate | None = None,
              mode: str = "zero", minimum: float | None = None, threshold: str = "1.0",
              detail_label: str = "failed_rows") -> Check:
    """A custom row check: ``fail(df)`` is a boolean Column (or SQL text) true on bad rows."""
    return Check(rule=rule, severity=severity, kind="rows", threshold=threshold, detail_label=detail_label,
                 fail=fail, scope=scope, mode=mode, minimum=minimum)


def row_count(minimum: int, maximum: int | None = None, severity: str = "error",
              rule: str = "row_count_expected") -> Check:
    """Row count within inclusive bounds; the upper bound is optional."""
    return Check(rule=rule, severity=severity, kind="row_count", threshold=f"min={minimum}; max={maximum}",
                 minimum=minimum, maximum=maximum)


def unique(keys: str | Sequence[str], severity: str = "critical", rule: str | None = None,
           observe: str = "distinct") -> Check:
    """Counts every row of a repeated key (nulls equal each other).

    ``observe='distinct'`` reports the number of distinct keys, null included;
    ``observe='surplus'`` reports rows minus distinct keys (the extra copies).
    """
    key_tuple = (keys,) if isinstance(keys, str) else tuple(keys)
    return Check(rule=rule or "_".join(key_tuple) + "_unique", severity=severity, kind="unique",
                 threshold="unique" if observe == "distinct" else "0", detail_label="duplicate_rows",
                 keys=key_tuple, observe=observe)


def foreign_key(column: str | Sequence[str], parent: DataFrame, parent_column: str | Sequence[str],
                severity: str = "critical", rule: str | None = None, skip_null_keys: bool = False,
                drop_when_empty: bool = False, mode: str = "zero", minimum: float | None = None) -> Check:
    """Child rows whose key equals no parent key are orphans.

    A null child key is an orphan unless the parent also holds null. With
    ``skip_null_keys`` only non-null keys are in scope, and ``drop_when_empty`` emits no
    result row when that scope is empty.
    """
    keys = (column,) if isinstance(column, str) else tuple(column)
    parent_keys = (parent_column,) if isinstance(parent_column, str) else tuple(parent_column)
    return Check(rule=rule or "_".join(keys) + "_referential_integrity", severity=severity, kind="foreign_key",
                 threshold="1.0" if minimum is None else _py_text(minimum), detail_label="orphan_rows",
                 keys=keys, parent=parent, parent_keys=parent_keys, skip_null_keys=skip_null_keys,
                 drop_when_empty=drop_when_empty, mode=mode, minimum=minimum)


def schema_matches(expected: dict[str, str], severity: str = "critical",
                   rule: str = "schema_columns_and_types") -> Check:
    """Missing, unexpected and wrongly typed columns; order and nullability are ignored."""
    return Check(rule=rule, severity=severity, kind="schema", threshold=_py_text(dict(expected)),
                 expected=tuple(expected.items()))


def column_set(expected: Sequence[str], severity: str = "critical", rule: str = "schema_columns") -> Check:
    """Column names only: PASS iff the name sets are equal; observed is the column count."""
    return Check(rule=rule, severity=severity, kind="column_set", threshold=str(len(expected)),
                 expected=tuple((c, "") for c in expected))


# ---------------------------------------------------------------------------
# Evaluation
# ---------------------------------------------------------------------------


def schema_diff(schema: T.StructType, expected: dict[str, str]) -> tuple[list[str], list[str], list[str]]:
    """(missing, unexpected, wrong_types), each sorted; compared case-sensitively."""
    actual = {f.name: simple_type_name(f.dataType) for f in schema.fields}
    missing_cols = sorted(set(expected) - set(actual))
    unexpected = sorted(set(actual) - set(expected))
    wrong = sorted(c for c in set(expected) & set(actual) if expected[c] != actual[c])
    return missing_cols, unexpected, wrong


def sql_text(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(value) -> str:
    return "CAST(NULL AS DOUBLE)" if value is None else f"CAST({float(value)!r} AS DOUBLE)"


def _struct_sql(index: int, dataset: str, check: Check, status: str, observed_num: str, failed: str,
                observed_value: str, detail: str) -> str:
    """One result row as a SQL ``named_struct``; the arguments are SQL expressions."""
    return (
        f"named_struct('_i', {index}, 'dataset', {sql_text(dataset)}, 'rule', {sql_text(check.rule)}, "
        f"'status', {status}, 'severity', {sql_text(check.severity)}, "
        f"'observed_num', CAST({observed_num} AS DOUBLE), 'failed_rows', CAST({failed} AS BIGINT), "
        f"'observed_value', CAST({observed_value} AS STRING), 'threshold', {sql_text(check.threshold)}, "
        f"'detail', CAST({detail} AS STRING))"
    )


def _literal_struct(index: int, dataset: str, check: Check, status: str, observed_num, failed: int,
                    observed_value: str, detail: str) -> str:
    return _struct_sql(index, dataset, check, sql_text(status), _sql_double(observed_num), str(int(failed)),
                       sql_text(observed_value), sql_text(detail))


def _exception_struct(index: int, dataset: str, check: Check, exc: Exception) -> str:
    message = str(exc).strip().splitlines()[0] if str(exc).strip() else ""
    return _literal_struct(index, dataset, check, "FAIL", None, 0, "exception", f"{type(exc).__name__}: {message}")


def _schema_struct(index: int, df: DataFrame, dataset: str, check: Check) -> str:
    expected = dict(check.expected)
    if check.kind == "column_set":
        names = set(df.columns)
        passed = names == set(expected)
        count = len(df.columns)
        return _literal_struct(index, dataset, check, "PASS" if passed else "FAIL", float(count),
                               0 if passed else 1, str(count), f"columns={sorted(names)}")
    miss, unexp, wrong = schema_diff(df.schema, expected)
    failed = len(miss) + len(unexp) + len(wrong)
    detail = f"missing={miss}; unexpected={unexp}; wrong_types={wrong}"
    return _literal_struct(index, dataset, check, "PASS" if failed == 0 else "FAIL", float(failed), failed,
                           detail, detail)


def _status_sql(condition: str) -> str:
    """PASS when the condition holds; a null condition fails."""
    return f"CASE WHEN {condition} THEN 'PASS' ELSE 'FAIL' END"


def _row_struct(index: int, dataset: str, check: Check, failed: str, scoped: str) -> str:
    """Result row of a row check from its failure and scope counts (SQL column names)."""
    unrounded = f"try_divide(CAST({scoped} - {failed} AS DOUBLE), CAST({scoped} AS DOUBLE))"
    rounded = f"coalesce(bround({unrounded}, 6), CAST(0.0 AS DOUBLE))"
    minimum = _sql_double(check.minimum)
    mode = check.mode
    if mode == "zero":
        status, observed = f"{failed} = 0", rounded
    elif mode == "rounded_min":
        status, observed = f"{rounded} >= {minimum}", rounded
    elif mode == "share_min":
        status, observed = f"{unrounded} >= {minimum}", unrounded
    elif mode == "share_eq":
        status, observed = f"{unrounded} = {minimum}", unrounded
    else:  # count_zero
        status, observed = f"{failed} = 0", f"CAST({failed} AS DOUBLE)"
    observed_text = f"CAST({failed} AS STRING)" if mode == "count_zero" else f"CAST({observed} AS STRING)"
    detail = f"concat({sql_text(check.detail_label + '=')}, CAST({failed} AS STRING))"
    return _struct_sql(index, dataset, check, _status_sql(status), observed, failed, observed_text, detail)


def _row_count_struct(index: int, dataset: str, check: Check, n: str) -> str:
    ok = f"{n} >= {int(check.minimum)}"
    if check.maximum is not None:
        ok += f" AND {n} <= {int(check.maximum)}"
    return _struct_sql(index, dataset, check, _status_sql(ok), n, f"CASE WHEN {ok} THEN 0 ELSE 1 END",
                       f"CAST({n} AS STRING)", sql_text(check.threshold))


def _as_rows(base: DataFrame, structs: Sequence[str]) -> DataFrame:
    """Turn SQL result structs evaluated over ``base`` into result rows."""
    return base.selectExpr(f"inline(array({', '.join(structs)}))")


def _row_aggregates(df: DataFrame, checks: Sequence[tuple[int, Check]]) -> DataFrame:
    """One global aggregate: the row count, and failure and scope counts per check."""
    built = []
    for i, check in checks:
        if check.kind != "rows":
            continue
        fail = check.fail(df)
        scope = check.scope(df) if check.scope is not None else None
        built.append((i, fail, scope))
    if all(isinstance(f, str) and (sc is None or isinstance(sc, str)) for _, f, sc in built):
        exprs = ["count(1) AS _n"]
        for i, fail, scope in built:
            if scope is None:
                exprs.append(f"count_if(coalesce({fail}, false)) AS _f{i}")
            else:
                exprs.append(f"count_if(coalesce({fail}, false) AND coalesce({scope}, false)) AS _f{i}")
                exprs.append(f"count_if(coalesce({scope}, false)) AS _s{i}")
        return df.selectExpr(*exprs)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, fail, scope in built:
        fail_col = truth(F.expr(fail) if isinstance(fail, str) else fail)
        if scope is None:
            aggs.append(F.count_if(fail_col).alias(f"_f{i}"))
        else:
            scope_col = truth(F.expr(scope) if isinstance(scope, str) else scope)
            aggs.append(F.count_if(fail_col & scope_col).alias(f"_f{i}"))
            aggs.append(F.count_if(scope_col).alias(f"_s{i}"))
    return df.agg(*aggs)


def _fused_rows(df: DataFrame, dataset: str, checks: list[tuple[int, Check]],
                literals: list[str]) -> DataFrame:
    """All row-predicate and row-count checks of one table in a single aggregate.

    A check whose columns do not resolve is found by resolving the checks one by
    one only when the fused aggregate fails to build, and becomes an exception row.
    """
    try:
        counts = _row_aggregates(df, checks)
    except Exception:
        good = []
        for i, check in checks:
            try:
                if check.kind == "rows":
                    _row_aggregates(df, [(i, check)])
                good.append((i, check))
            except Exception as exc:  # an unusable check becomes a FAIL row; the rest still run
                literals.append(_exception_struct(i, dataset, check, exc))
        checks = good
        counts = _row_aggregates(df, checks)
    structs = [
        _row_count_struct(i, dataset, c, "_n") if c.kind == "row_count"
        else _row_struct(i, dataset, c, f"_f{i}", f"_s{i}" if c.scope is not None else "_n")
        for i, c in checks
    ]
    return _as_rows(counts, structs + literals)


def key_frequencies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per distinct key (null is one key): one shuffle, combined map-side first."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))


def _unique_rows(df: DataFrame, dataset: str, index: int, check: Check) -> DataFrame:
    counts = key_frequencies(df, check.keys).selectExpr(
        "coalesce(sum(CASE WHEN _copies > 1 THEN _copies END), 0) AS dup",
        "count(1) AS distinct_keys", "coalesce(sum(_copies), 0) AS n")
    detail = "concat('duplicate_rows=', CAST(dup AS STRING))"
    if check.observe == "surplus":
        struct = _struct_sql(index, dataset, check, _status_sql("n - distinct_keys = 0"), "n - distinct_keys", "dup",
                             "CAST(n - distinct_keys AS STRING)", detail)
    else:
        struct = _struct_sql(index, dataset, check, _status_sql("dup = 0"), "distinct_keys", "dup",
                             "CAST(distinct_keys AS STRING)", detail)
    return _as_rows(counts, [struct])


def foreign_key_counts(child: DataFrame, keys: Sequence[str], parent: DataFrame, parent_keys: Sequence[str],
                       skip_null_keys: bool = False) -> DataFrame:
    """One row: ``child_rows`` in scope and ``orphan_rows`` among them.

    Child and parent keys are stacked and grouped once by key: each group knows how
    many child rows it has and whether any parent row has the key. Grouping is
    null-safe by nature (null is one group), repeated parents cannot multiply child
    rows, and partial aggregation collapses a hot key map-side, so the whole check
    is a single shuffle of at most one row per key per task.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    c = child.selectExpr(*[f"`{k}` AS {n}" for k, n in zip(keys, names)], "CAST(1 AS BIGINT) AS _rows",
                         "false AS _parent")
    if skip_null_keys:
        c = c.where(" AND ".join(f"{n} IS NOT NULL" for n in names))
    p = parent.selectExpr(*[f"`{k}` AS {n}" for k, n in zip(parent_keys, names)], "CAST(0 AS BIGINT) AS _rows",
                          "true AS _parent")
    per_key = c.union(p).groupBy(*names).agg(F.sum("_rows").alias("_rows"), F.max("_parent").alias("_parent"))
    return per_key.selectExpr(
        "CAST(coalesce(sum(_rows), 0) AS BIGINT) AS child_rows",
        "CAST(coalesce(sum(CASE WHEN NOT _parent THEN _rows END), 0) AS BIGINT) AS orphan_rows")


def _foreign_key_rows(df: DataFrame, dataset: str, index: int, check: Check) -> DataFrame:
    counts = foreign_key_counts(df, check.keys, check.parent, check.parent_keys, check.skip_null_keys)
    if check.drop_when_empty:
        counts = counts.where("child_rows > 0")
    return _as_rows(counts, [_row_struct(index, dataset, check, "orphan_rows", "child_rows")])


def _require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"{what} lacks column(s) {absent}")


def run_checks(df: DataFrame, dataset: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df``; one result row per check, in the given order.

    Result columns: dataset, rule, status, severity, observed_num, failed_rows,
    observed_value, threshold, detail. Optional foreign-key checks with an empty scope
    produce no row. Result rows are built as SQL expressions over the aggregates, so a
    suite costs a handful of plan constructions however many checks it has.
    """
    spark = df.sparkSession
    parts: list[DataFrame] = []
    fused: list[tuple[int, Check]] = []
    literals: list[str] = []
    for i, check in enumerate(checks):
        if check.severity not in SEVERITIES:
            raise ValueError(f"unknown severity {check.severity!r} for {check.rule}")
        try:
            if check.kind in ("schema", "column_set"):
                literals.append(_schema_struct(i, df, dataset, check))
            elif check.kind in ("rows", "row_count"):
                fused.append((i, check))
            elif check.kind == "unique":
                _require_columns(df, check.keys, "table")
                parts.append(_unique_rows(df, dataset, i, check))
            elif check.kind == "foreign_key":
                _require_columns(df, check.keys, "table")
                _require_columns(check.parent, check.parent_keys, "parent table")
                parts.append(_foreign_key_rows(df, dataset, i, check))
            else:
                raise ValueError(f"unknown check kind {check.kind!r}")
        except Exception as exc:  # an unusable check becomes a FAIL row; the rest still run
            literals.append(_exception_struct(i, dataset, check, exc))
    if fused:
        parts.insert(0, _fused_rows(df, dataset, fused, literals))
    elif literals:
        parts.insert(0, _as_rows(spark.range(1), literals))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    # Results are a handful of rows: order them inside one partition, no shuffle.
    return out.coalesce(1).sortWithinPartitions("_i").drop("_i")


def run_isolated(df: DataFrame, dataset: str, checks: Sequence[Check]) -> DataFrame:
    """:func:`run_checks`, evaluated at once, so that errors in the data fail one check only.

    All checks share their jobs as usual. Only when these fail does each check run alone; one that still
    fails becomes a FAIL row that names the error. The results, one row per check, pass through the driver.
    """
    spark = df.sparkSession
    try:
        rows = run_checks(df, dataset, checks).collect()
    except Exception:
        rows = []
        for check in checks:
            try:
                rows += run_checks(df, dataset, [check]).collect()
            except Exception as exc:  # a check that fails on some row becomes a FAIL row; the rest still run
                rows += _as_rows(spark.range(1), [_exception_struct(0, dataset, check, exc)]).drop("_i").collect()
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def union_results(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of result tables that share the result column order."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out
