"""Reading the source tables and publishing versioned snapshots."""
