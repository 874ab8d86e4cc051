"""Text corpus preprocessing for language model training.

The operators take DataFrames with an integer ``doc_id`` and a ``text`` column. In all of them, null
text is treated as empty, ids may be null or duplicated, additional columns may have any name, and
empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
