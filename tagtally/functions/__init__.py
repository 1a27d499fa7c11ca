"""Column-level helpers for per-code aggregation, estimation formulas, ids and timestamps."""
