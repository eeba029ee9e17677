"""Approximate queries with stated error bounds, using sketches, hashing and sampling."""
