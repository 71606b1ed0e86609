"""Training corpus preparation: filtering, deduplication, mixing, sharding and tokenization.

Operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
