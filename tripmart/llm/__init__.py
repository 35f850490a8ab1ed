"""Operators that prepare text for training language models.

Documents have an integer ``doc_id`` and a ``text`` column. Inputs may contain nulls, duplicate rows
and extra columns with arbitrary names; each operator documents how it handles them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
