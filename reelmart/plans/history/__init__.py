"""Slowly changing dimensions and incremental loads that keep stored tables up to date."""
