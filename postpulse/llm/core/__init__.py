"""Shared utilities for the corpus operators: executor-side array helpers and skew-tolerant joins."""
