"""Corpus preparation for language-model training: search, filtering, deduplication, mixing and token output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need its dependencies but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
