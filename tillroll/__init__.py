"""Receipt imputation, file-drop ingestion and small predictive models on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
