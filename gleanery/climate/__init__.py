"""Daily weather readings: the raw feed, the stored table, and its load strategies."""
