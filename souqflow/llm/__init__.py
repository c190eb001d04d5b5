"""Corpus preparation for language-model training data, on Spark.

Each module holds one operator. Python steps run per Arrow batch inside tasks;
their code travels to the workers by value, so workers need the third-party
libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
