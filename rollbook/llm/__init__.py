"""Text corpus preprocessing for language model training.

Operators read the columns listed in their docstrings, usually ``doc_id`` and ``text``, and are unaffected
by extra columns, regardless of their names. Empty input produces empty output. Rows with the same
``doc_id`` and ``text`` are duplicates of one document. A null ID is treated like any other ID, and rows
with the same ID but different text are distinct documents.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
