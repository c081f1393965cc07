"""Contract documents: one YAML file per dataset drives its validation.

A contract declares the schema, the primary key (a list, so composite keys work),
candidate keys, required columns, foreign keys, accepted values, value constraints,
not-in-future columns and completeness minimums, each with a severity. ``compile``
turns a contract into check specs; ``run_contract`` evaluates them with one fused
scan of the table plus one grouping per key or relationship.

Keys of a contract document::

    dataset, table, schema {column: type}, schema_severity,
    primary_key {columns, severity}, candidate_keys [{columns, severity}],
    required {columns, severity},
    foreign_keys [{columns, references, parent_columns, severity, optional}],
    accepted_values [{column, values, severity}],
    constraints [{rule, column, condition, scope, severity}],
    not_in_future [{rule, column, reference_time, severity}],
    completeness [{column, minimum, severity}]

Conditions and scopes are Spark SQL; in a condition ``value`` stands for the column.
Constraints skip missing values, which the required-column checks cover.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.columns import truth
from lakecheck.model import DATASETS
from lakecheck.operators import checks as C
from lakecheck.sources.tables import read_raw, read_raw_layer

CONTRACT_DIR = Path(__file__).resolve().parent.parent / "contracts"
KNOWN_KEYS = {
    "dataset", "table", "schema", "schema_severity", "primary_key", "candidate_keys", "required",
    "foreign_keys", "accepted_values", "constraints", "not_in_future", "completeness", "description",
}


class ContractError(ValueError):
    """A contract document that cannot be used."""


def load_contract(source: str | Path | Mapping) -> dict:
    """A contract from a mapping, a YAML/JSON file, or a bundled dataset name."""
    if isinstance(source, Mapping):
        doc = dict(source)
    else:
        path = Path(source)
        if not path.suffix and not path.exists():
            path = CONTRACT_DIR / f"{source}.yml"
        with path.open(encoding="utf-8") as handle:
            doc = yaml.safe_load(handle)
    validate_contract(doc)
    return doc


def validate_contract(doc: Mapping) -> None:
    """Reject documents that cannot drive a suite; say why."""
    if not isinstance(doc, Mapping):
        raise ContractError("a contract must be a mapping")
    unknown = set(doc) - KNOWN_KEYS
    if unknown:
        raise ContractError(f"unknown contract sections: {sorted(unknown)}")
    if not doc.get("dataset"):
        raise ContractError("a contract needs a dataset name")
    schema = doc.get("schema") or {}
    if not isinstance(schema, Mapping) or not schema:
        raise ContractError(f"{doc['dataset']}: a contract needs a non-empty schema")
    pk = (doc.get("primary_key") or {}).get("columns", [])
    missing_pk = [c for c in pk if c not in schema]
    if missing_pk:
        raise ContractError(f"{doc['dataset']}: primary key columns not in schema: {missing_pk}")
    for section in ("primary_key", "required"):
        sev = (doc.get(section) or {}).get("severity", "critical")
        if sev not in C.SEVERITIES:
            raise ContractError(f"{doc['dataset']}: unknown severity {sev!r} in {section}")
    for section in ("candidate_keys", "foreign_keys", "accepted_values", "constraints", "not_in_future",
                    "completeness"):
        for item in doc.get(section) or []:
            sev = item.get("severity", "error")
            if sev not in C.SEVERITIES:
                raise ContractError(f"{doc['dataset']}: unknown severity {sev!r} in {section}")


def bundled_contracts() -> dict[str, dict]:
    return {name: load_contract(name) for name in DATASETS}


def compile_contract(doc: Mapping, parents: Mapping[str, DataFrame] | None = None) -> list[C.Check]:
    """Check specs for one contract; ``parents`` maps referenced datasets to tables."""
    parents = parents or {}
    specs: list[C.Check] = [
        C.schema_matches(dict(doc["schema"]), severity=doc.get("schema_severity", "critical"),
                         rule="schema_matches_contract")
    ]
    pk = doc.get("primary_key") or {}
    pk_cols = list(pk.get("columns", []))
    pk_sev = pk.get("severity", "critical")
    for c in pk_cols:
        specs.append(C.not_null(c, severity=pk_sev))
    if pk_cols:
        specs.append(C.unique(pk_cols, severity=pk_sev))
    for ck in doc.get("candidate_keys") or []:
        specs.append(C.unique(list(ck["columns"]), severity=ck.get("severity", "error")))
    for fk in doc.get("foreign_keys") or []:
        parent = parents.get(fk["references"])
        if parent is None:
            raise ContractError(f"{doc['dataset']}: no table given for parent {fk['references']!r}")
        optional = bool(fk.get("optional", False))
        specs.append(C.foreign_key(list(fk["columns"]), parent, list(fk.get("parent_columns", fk["columns"])),
                                   severity=fk.get("severity", "critical"), skip_null_keys=optional,
                                   drop_when_empty=optional))
    for av in doc.get("accepted_values") or []:
        specs.append(C.accepted_values(av["column"], list(av["values"]), severity=av.get("severity", "error")))
    for con in doc.get("constraints") or []:
        scope_sql = con.get("scope")
        scope = (lambda df, s=scope_sql: s) if scope_sql else None
        specs.append(C.constraint(con["column"], con["condition"], rule=con["rule"],
                                  severity=con.get("severity", "error"), scope=scope))
    for nf in doc.get("not_in_future") or []:
        specs.append(C.not_in_future(nf["column"], nf["reference_time"], severity=nf.get("severity", "critical"),
                                     rule=nf.get("rule")))
    required = doc.get("required") or {}
    for c in required.get("columns", []):
        specs.append(C.not_null(c, severity=required.get("severity", "error")))
    for cp in doc.get("completeness") or []:
        specs.append(C.completeness(cp["column"], minimum=float(cp.get("minimum", 0.99)),
                                    severity=cp.get("severity", "warning")))
    return specs


def run_contract(df: DataFrame, doc: Mapping, parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Validate ``df`` against a contract: one result row per rule."""
    return C.run_checks(df, doc["dataset"], compile_contract(doc, parents))


def _suite(spark: SparkSession, raw_dir: str, dataset: str) -> DataFrame:
    doc = load_contract(dataset)
    needed = {fk["references"] for fk in doc.get("foreign_keys") or []}
    parents = {name: read_raw(spark, raw_dir, name) for name in needed}
    return run_contract(read_raw(spark, raw_dir, dataset), doc, parents)


def contract_suite_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw orders against the order contract."""
    return _suite(spark, raw_dir, "orders")


def contract_suite_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw payments against the payment contract."""
    return _suite(spark, raw_dir, "payments")


def contract_suite_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw events against the event contract."""
    return _suite(spark, raw_dir, "events")


def contract_suite_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw customers against the customer contract."""
    return _suite(spark, raw_dir, "customers")


def contract_suite_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw products against the product contract."""
    return _suite(spark, raw_dir, "products")


def contract_suite_all(spark: SparkSession, raw_dir: str, contracts: Mapping[str, Mapping] | None = None) -> DataFrame:
    """Every raw table against its contract document (bundled ones by default)."""
    docs = dict(contracts) if contracts else bundled_contracts()
    tables = read_raw_layer(spark, raw_dir)
    parts = [run_contract(tables[name], doc, tables) for name, doc in docs.items()]
    return C.union_results(parts)
