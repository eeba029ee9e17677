"""Load landed CSV feeds into typed staging tables and quarantine invalid records."""
