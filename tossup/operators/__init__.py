"""Generic DataFrame transformations with no election-specific logic."""
