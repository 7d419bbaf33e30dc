"""hyperplane: binary linear classification on Spark DataFrames.

The library reads, validates and generates labelled tables, builds one-hot and
polynomial features, makes reproducible splits and folds, trains random-search,
perceptron and logistic-regression models (optionally L2-regularised), and
reports predictions, metrics, training histories and decision boundaries as
DataFrames.  All per-row work runs on Spark executors; only model-sized state
(a few weights per model) is held on the Spark driver.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside tasks (Arrow batch kernels) are shipped by value, so
# executors need only PySpark, NumPy and PyArrow - not this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
