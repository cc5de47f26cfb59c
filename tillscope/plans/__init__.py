"""Idempotent end-to-end jobs that read input, compose operators and write tables."""
