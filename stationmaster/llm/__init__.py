"""Preparation of text corpora for language-model training: filtering, deduplication, mixing, tokens and shards.

The operators take DataFrames with caller-named columns; `queries` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers with their code, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
