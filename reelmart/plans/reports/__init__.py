"""Exact reports on movies, genres, users, activity and tags."""
