"""Customer-support data engine on Apache Spark.

Loads shop tables and landed files, answers keyed support questions in bulk,
chunks and indexes knowledge-base text, searches it, keeps indexes in step
with change feeds and turns customer messages into tool calls and tickets.
Every job takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Spark tasks (pandas UDFs, cogroup
# scorers) are shipped by value, so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
