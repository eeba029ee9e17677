"""Recommendations computed from exact counts of user-movie interactions."""
