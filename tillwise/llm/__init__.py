"""Text corpus preparation for language-model training: filtering, deduplication and mixing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need NumPy and Arrow installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
