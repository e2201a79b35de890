"""Blood-cell image classification on Spark: image ingestion, model training and reporting."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize helpers with their tasks, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
