"""Idempotent batch jobs that compose operators and write their results."""
