"""DataFrame operators: validation, fusion, rollups, selections and geometry."""
