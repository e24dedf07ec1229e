"""Incremental and streaming maintenance of the combined tables, committed through a ledger."""
