"""Batch jobs that compose operators and write to a `Store`. Each is safe to rerun after an interruption."""
