"""Text corpus preprocessing for language model training: deduplication, scanning, scoring and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Null IDs are preserved, but non-null IDs take precedence when selecting the minimum or maximum ID.
- Rows with the same ID and text are duplicates of one document, and each gets the same result.
  Rows with the same ID but different text are distinct documents.
- Other columns never affect the result. Output columns overwrite passthrough columns with the same name.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
