"""Property listings: map tile crawling, monthly snapshots and reports."""
