"""Shared column expressions and small DataFrame helpers used by many operators."""

from stockroom.functions.columns import (
    DIRECTIONS,
    ReportFilter,
    as_timestamp,
    canonical_map,
    direction,
    holding_value,
    ledger_flows,
    month_before,
    movements,
    name_groups,
    spelling_key,
    starts_day,
    with_canonical,
)

__all__ = [
    "DIRECTIONS",
    "ReportFilter",
    "as_timestamp",
    "canonical_map",
    "direction",
    "holding_value",
    "ledger_flows",
    "month_before",
    "movements",
    "name_groups",
    "spelling_key",
    "starts_day",
    "with_canonical",
]
