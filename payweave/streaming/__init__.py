"""Structured Streaming jobs.

Labels arrive months late and no row may be dropped, so these jobs do not use watermarks. Each job
stores its checkpoint and tables in one state directory, and resumes from it without data loss or
duplicates.
"""
