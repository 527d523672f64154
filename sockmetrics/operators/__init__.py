"""Reusable DataFrame operators: decoding, the ledger and running computations."""
