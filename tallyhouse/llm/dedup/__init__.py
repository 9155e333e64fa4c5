"""Near-duplicate document detection and removal."""
