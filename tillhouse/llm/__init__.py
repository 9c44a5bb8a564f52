"""Prepare a text corpus for language model training: filter, deduplicate, mix, pack and shard.

Python functions that run inside tasks are pickled by value, so executors need numpy, pyarrow,
xxhash and tokenizers installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
