"""Column expressions, and Arrow helpers for processing vector batches on executors."""
