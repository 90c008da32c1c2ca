"""Prepare text for training language models: filter, deduplicate, scan, repair and store it.

Nothing else in the library imports this package. Operators read only the specified columns, so
other columns can have any name. They return either a report with a fixed schema or, for filters,
the input columns. Ids are integers. Empty input produces empty output.
"""

from pyspark import cloudpickle

import kerbside

# Pickle kerbside by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(kerbside)
