"""Streaming jobs that keep tables up to date as files and rows arrive.

None of them uses a watermark, because an extract may arrive days late and must still be processed.
State that would therefore grow without bound is kept in Parquet tables rather than in the
executors' state store.
"""
