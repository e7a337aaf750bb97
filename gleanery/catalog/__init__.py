"""Dataset catalog: registry entries, snapshots and data files."""
