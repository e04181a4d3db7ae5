"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them.

Documents are rows with an integer `doc_id` and a `text`. Unless documented otherwise, null text is treated as
empty, each row is a separate document even if its id is null or duplicated, and empty input produces an empty
result. When an operator passes other columns through, its output columns overwrite any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
