"""Storage layer for reading and publishing tables."""
