"""Text corpus preprocessing for language-model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator reads only the columns
it explicitly references, so other columns can have any name. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
