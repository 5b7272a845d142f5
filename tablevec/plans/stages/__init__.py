"""Standalone stages of the vector jobs, for debugging unexpected values and dropped rows."""
