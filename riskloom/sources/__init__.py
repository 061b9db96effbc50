"""Readers and writers for the transaction, merchant, request and decision tables."""

from riskloom.sources.tables import (
    MissingColumnsError,
    check_required_columns,
    read_decisions,
    read_landed_transactions,
    read_merchants,
    read_requests,
    read_table,
)

__all__ = [
    "MissingColumnsError", "check_required_columns", "read_decisions",
    "read_landed_transactions", "read_merchants", "read_requests", "read_table",
]
