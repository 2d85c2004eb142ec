"""Streaming forms of the jobs: raw ingest, reply linking across micro-batches, and post
statistics with per-post state, all checkpointed so that a restart loses and repeats no row."""
