"""Slow, plain-Python reference implementations of the queries, sharing no code with the library."""
