"""Prepare text corpora for language model training: extract, filter, deduplicate, tokenize, pack.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
each task, so executors need the third-party dependencies but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
