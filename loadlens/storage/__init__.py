"""Data contracts, readers and writers for the bronze, silver, gold and ops tables."""
