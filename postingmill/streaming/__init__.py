"""Structured Streaming jobs.

Postings and notifications can arrive months late and must not be dropped, so no job here sets a
watermark. Each job resumes from its checkpoint and produces the same result regardless of how its
input is split into micro-batches.
"""
