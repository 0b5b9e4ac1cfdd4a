"""Structured Streaming jobs that incrementally update tables as pages, records and log lines arrive.

Crawl rows can arrive days late and must not be dropped, so the jobs use no watermarks. Spark's state store
holds one small entry per key or key range. Every job resumes from its checkpoint on restart.
"""
