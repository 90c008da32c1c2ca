"""Graph algorithms implemented as iterative joins and aggregations.

Edge DataFrames have ``src``, ``dst`` and a measure column; node DataFrames have a ``node`` column.
The graph stays distributed: the driver collects only a convergence metric per iteration. Each
iteration is checkpointed to shared storage, so query plans don't grow and losing an executor costs
at most one iteration.
"""
