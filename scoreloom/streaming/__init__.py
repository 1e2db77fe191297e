"""Structured Streaming jobs that incrementally update stored tables as rows and files arrive.

Rows may arrive days late and must not be dropped, which rules out watermarks. Each job therefore
keeps its state in the tables it maintains, and a micro-batch updates only the affected keys or
days. Batch processing is idempotent, so a job can safely be restarted at any point.
"""
