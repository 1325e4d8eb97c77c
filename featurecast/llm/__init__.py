"""Text preparation for language-model training: filtering, deduplication, formatting and packing.

Operators take DataFrames with ``doc_id`` and ``text`` columns; use ``select`` to rename as needed.
Unless documented otherwise, all operators handle edge cases the same way:

* A null text is treated as empty. Texts are never truncated.
* ``doc_id`` is only passed through, so it may be null or duplicated. Each row gets its own result.
* An empty input produces an empty result with the usual schema.
* Other columns are ignored, regardless of their names. Filters return them unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
