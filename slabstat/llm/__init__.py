"""Preparing text corpora for language-model training: cleaning, de-duplication, scoring, mixing, encoding."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, which spares installing the library there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
