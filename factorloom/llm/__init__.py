"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

The rest of the library does not depend on this package. A documents DataFrame has an integer
``doc_id`` column and a ``text`` column. Operators that return documents pass all other columns
through unchanged, unless documented otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
