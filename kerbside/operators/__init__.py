"""Generic DataFrame transformations with no taxi-specific logic."""
