"""Structured Streaming jobs over raw logs arriving as files, each with a checkpoint and a
restart-safe sink."""
