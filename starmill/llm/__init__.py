"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator preserves the other input
columns, except that an added column overwrites one of the same name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
