"""Preparation of text corpora for language-model training, as Spark jobs.

Nothing else in the library imports this package. Each module holds one
operator with its own interface; ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Spark's Python workers travel with their code, so the
# library only has to be installed where the job is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
