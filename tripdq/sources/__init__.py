"""Reading batches, recognising layouts and publishing trip tables."""
