"""Scalability tests on synthetic data: shuffles and tasks must stay small as tables grow."""
