"""Table dependencies and the batch, streaming and serving jobs for those tables."""
