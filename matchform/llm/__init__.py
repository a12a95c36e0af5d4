"""Operators that prepare a text corpus for training language models.

All of them take a table with ``doc_id`` and ``text``; see ``corpus`` for edge-case row handling.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
