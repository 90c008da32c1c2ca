"""Headline, revenue, route, demand and fleet reports built from cleaned trips."""
