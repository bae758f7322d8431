"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with a ``text`` column, and most return it with new columns.
A new column overwrites an existing one of the same name; all other columns pass through. Nothing
else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
