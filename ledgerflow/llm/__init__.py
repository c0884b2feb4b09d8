"""Corpus preparation for language-model training: filtering, deduplication, scanning, scoring and packing.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); ``queries`` applies them to a folder of tables. Nothing else
in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so the library need only be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
