"""Embedding, search, recommendation and modelling jobs for the product catalogue."""
