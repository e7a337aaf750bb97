"""Country and territory data extracted from nested source records."""
