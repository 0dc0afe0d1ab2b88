"""Batch jobs that write data. Each publishes its output atomically, so it is safe to rerun after any failure."""
