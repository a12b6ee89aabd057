"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- ``doc_id`` may be null or duplicated, and each input row produces one output row;
- other columns are ignored or passed through unchanged, regardless of their names;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
