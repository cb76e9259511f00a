"""Continuous forms of the decode, alarm and cleaning jobs."""
