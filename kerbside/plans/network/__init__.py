"""Graph analyses with zones as nodes and the trips between them as edges.

Trips are first aggregated to one row per route. That step accounts for nearly all the work and
produces a graph whose size is independent of the number of trips.
"""
