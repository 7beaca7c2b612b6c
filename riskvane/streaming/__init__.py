"""Structured Streaming jobs that incrementally update the tables in a `Store`.

No job uses a watermark: economic data is revised for years, so late rows must still be processed. Each
job resumes from its checkpoint in the store and writes idempotently, so batches can safely be replayed.
"""
