"""Column-expression helpers shared by operators and plans."""

from dqlens.functions.columns import (
    DIMENSION_BY_KIND,
    ISSUE_TYPE_BY_KIND,
    cents_to_dollars,
    default_dimension,
    default_issue_type,
    is_failing,
    micros_since_epoch,
    order_key,
    pass_ratio,
    round_to_long,
    seconds_between,
    shift,
    ts_literal,
)

__all__ = [
    "DIMENSION_BY_KIND",
    "ISSUE_TYPE_BY_KIND",
    "cents_to_dollars",
    "default_dimension",
    "default_issue_type",
    "is_failing",
    "micros_since_epoch",
    "order_key",
    "pass_ratio",
    "round_to_long",
    "seconds_between",
    "shift",
    "ts_literal",
]
