"""Warehouse layers: bronze, silver and gold tables, the zone dimension and a star schema."""
