"""Plans for defining, refreshing, publishing and loading datasets."""
