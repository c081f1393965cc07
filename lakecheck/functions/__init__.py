"""Column-expression helpers."""

from lakecheck.functions.columns import (
    decimal_text_to_double,
    in_set,
    missing,
    nan_to_null,
    norm_domain_text,
    present,
    rounded_share,
    row_digest_parts,
    share,
    truth,
)

__all__ = [
    "decimal_text_to_double",
    "in_set",
    "missing",
    "nan_to_null",
    "norm_domain_text",
    "present",
    "rounded_share",
    "row_digest_parts",
    "share",
    "truth",
]
