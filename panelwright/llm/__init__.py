"""Prepare text corpora for language-model training: filter, deduplicate, format and pack.

Nothing else in the library imports this package. Its operators follow these conventions:

- Input columns may have any names. Operators that add columns overwrite existing columns of the
  same name (case-insensitive); operators that filter return the input columns unchanged.
- Each input row is a separate document, even if its ID is null or duplicated.
- Texts are processed in full. Invalid UTF-8 bytes are treated as U+FFFD.
- Empty input produces an empty result with the usual schema.
- Intermediate results are stored in `spark.checkpoint.dir`, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
