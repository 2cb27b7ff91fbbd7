"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator returns one row per input row, with the result columns
appended to the input columns. A result column replaces any input column of the same name. Ids are
integers. Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import kerbflow

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(kerbflow)
