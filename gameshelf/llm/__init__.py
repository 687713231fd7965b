"""Prepare a text corpus for training language models: scan, filter, deduplicate, decontaminate, redact and pack.

Operators that evaluate each text independently are Column-to-Column functions. Those that compare texts take a
DataFrame and identify each text by its hash, so ids may be null or duplicated. Null text is always treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
