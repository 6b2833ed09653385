"""Readers with declared schemas and input checks."""

from custvalue.sources.purchases import (
    ACCOUNT_SCHEMA,
    MARKET_SCHEMA,
    PURCHASE_COLUMNS,
    PURCHASE_LINE_SCHEMA,
    RULE_SCHEMA,
    input_schema_check,
    read_accounts,
    read_markets,
    read_purchase_lines,
    read_segment_rules,
    require_purchase_columns,
    scan_purchases,
    table_path,
)

__all__ = [
    "ACCOUNT_SCHEMA",
    "MARKET_SCHEMA",
    "PURCHASE_COLUMNS",
    "PURCHASE_LINE_SCHEMA",
    "RULE_SCHEMA",
    "input_schema_check",
    "read_accounts",
    "read_markets",
    "read_purchase_lines",
    "read_segment_rules",
    "require_purchase_columns",
    "scan_purchases",
    "table_path",
]
