"""Text corpus curation for language model training. Not imported by the rest of the library.

Operators take a DataFrame with `doc_id` (BIGINT) and `text` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, including duplicates and rows with a null `doc_id`;
- other columns are ignored, so their names cannot collide with output columns;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
