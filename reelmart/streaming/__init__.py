"""Structured Streaming jobs that keep stored tables up to date.

Each ``start_*`` function takes streaming DataFrames and a target, and returns the running query.
Calling it again with the same target resumes where it stopped. Ratings can arrive more than a year
late and must not be dropped, so no job sets a watermark on their event time. Unbounded state is
therefore kept in stored tables instead of the state store, and each batch reads only what it needs.
"""
