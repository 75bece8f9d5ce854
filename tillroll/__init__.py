"""Receipt analytics on Apache Spark.

``functions`` holds column expressions, ``operators`` and ``clustering`` transform DataFrames, ``sources``
reads and writes files, ``plans`` and ``streaming`` are the jobs that maintain stored tables, and ``queries``
runs each of them over a directory of input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
