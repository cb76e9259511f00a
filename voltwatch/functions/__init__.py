"""Column expressions: the per-row vocabulary every job is written in."""
