"""Batch jobs and reports on trip data, with one package per subject area.

In each package, the processing modules operate on the DataFrames and paths passed to them.
``queries.py`` runs each job end to end on a directory of tables, as ``query(spark, data_dir)``, and
``sql.py`` defines the expected results in DuckDB SQL for the tests.
"""
