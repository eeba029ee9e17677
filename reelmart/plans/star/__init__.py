"""The star schema: six dimensions, two fact models, the full rebuild and the dashboard.

``fact_ratings`` is the *legacy* fact table. It joins on unrelated ids, but existing charts depend
on the result, so its behaviour is preserved exactly. For new work, use the *rating-grain* model,
which has one row per rating and two bridge tables.
"""
