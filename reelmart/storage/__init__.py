"""Storage layer: shared scratch space, tables with atomic writes, the catalog and exports."""
