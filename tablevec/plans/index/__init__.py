"""Jobs that load, maintain, profile, deliver and back up the vector index."""
