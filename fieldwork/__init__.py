"""fieldwork: Spark DataFrame jobs for text features, rating recommendations and
accelerometer activity classification, with the metrics and experiment tables
those jobs produce.

Sub-packages:

* ``functions`` - Column expressions (text standardisation, rating scales,
  signal reshaping, number formatting).
* ``operators`` - DataFrame-in, DataFrame-out building blocks (vocabularies,
  features, splits, joins, metrics, run-history analysis).
* ``models`` - MLlib-backed training, fold-in and batch scoring.
* ``sources`` - readers and writers (CSV, text trees, archives, reports).
* ``streaming`` - Structured Streaming jobs that keep tables current.
* ``plans`` - end-to-end jobs that take ``(spark, tables_dir)`` and return a
  DataFrame.
"""

import sys

from pyspark import cloudpickle

__all__ = ["functions", "operators", "models", "sources", "streaming", "plans"]

# Functions handed to Spark (pandas functions, stateful stream functions) are
# serialised with their code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
