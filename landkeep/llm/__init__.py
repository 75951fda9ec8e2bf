"""Text preparation for language-model training corpora, as Spark operators."""

import sys

from pyspark import cloudpickle

# Functions used in Python workers travel with the job, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
