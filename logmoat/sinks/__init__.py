"""Writers for file exports and incrementally loaded tables."""
