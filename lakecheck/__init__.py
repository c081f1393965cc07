"""lakecheck: contract-driven data validation, repair and quality history on Spark.

Checks any DataFrame against declared rules (schema, completeness, uniqueness,
accepted values, referential integrity, freshness, volume), turns results into
severity-weighted scores and a queryable run history, and promotes raw data through
bronze, silver and gold layers with built-in DataFrame operations.
"""

__version__ = "0.1.0"
