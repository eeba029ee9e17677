"""Graphs built from ratings and tags."""
