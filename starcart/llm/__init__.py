"""Text and embedding preparation for language-model training: filtering, deduplication, mixing, packing and sharding.

Document DataFrames have columns `doc_id` and `text`; embedding DataFrames have `vec_id` and `embedding`. IDs are
integers. Extra columns never affect results, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so that executors need their dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
