"""Sentiment, topic and market-basket analytics on Apache Spark.

The package is layered; each layer imports only from those listed before it:

- ``functions``: column expressions, such as tokenizers and ratings.
- ``sources``: readers and writers for tables, CSV exports and reports.
- ``operators``: DataFrame transformations and models.
- ``jobs`` and ``streaming``: batch and streaming jobs that persist their results.
- ``plans``: predefined queries over a directory of the standard tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so executors can run the package's functions without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
