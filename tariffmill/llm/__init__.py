"""Corpus preparation for language model training.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column; embedding operators take an integer
``vec_id`` and an ``embedding`` array. Operators that return their input rows pass all other columns through,
regardless of name, except that an output column replaces an input column of the same name. Empty input produces an
empty result with the usual schema.

The data may be heavily skewed on any text, line, source or vector. Ids may also be null or duplicated, but they are
used to distribute skewed groups across tasks, so large tables should have well-distributed ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
