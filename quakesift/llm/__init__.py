"""Operators that prepare text corpora for training language models.

A corpus is a table with an integer ``doc_id`` and a ``text`` column. Operators read no other columns, so extra columns
may have any name, and the ``drop_*`` and ``keep_*`` filters pass them through unchanged. Null text is treated as empty,
texts are never truncated, and empty input produces empty output. Each operator documents how it handles ties,
duplicate rows and null ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
