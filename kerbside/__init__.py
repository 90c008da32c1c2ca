"""Turn raw taxi trip files into validated, queryable tables with PySpark.

``functions`` contains column expressions, ``operators`` contains generic DataFrame transformations
and ``sources`` handles file I/O. ``trips`` and ``zones`` apply them to the two input datasets.
On top of these, ``plans`` defines batch jobs and reports, and ``streaming`` defines streaming jobs.
"""

__version__ = "0.1.0"
