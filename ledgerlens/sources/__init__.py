"""Declared-schema readers and replace-in-full sinks for raw logs, seeds and ledger tables."""
