"""Operators that turn a raw text corpus into training data for language models.

They cover cleaning (:mod:`html_extraction`, :mod:`quality_rules`, :mod:`importance`), deduplication
(:mod:`simhash`, :mod:`substring_dedup`, :mod:`embedding_dedup`) and output preparation
(:mod:`mixing`, :mod:`packing`, :mod:`token_shards`, :mod:`token_counts`). :mod:`documents` defines
their shared conventions, and :mod:`queries` runs them against a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
