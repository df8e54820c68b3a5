"""Ledger appends, maintenance and recovery from the delivery log."""
