"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Operators take DataFrames with the columns listed in their docstrings and follow these conventions:

- Extra columns are never read, so they cannot cause name collisions.
- Rows with a null id are dropped, because results could not reference them.
- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Intermediate results are written as Parquet under ``spark.checkpoint.dir``, and all randomness is
  derived from hashes of the data, so executor loss does not affect results.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
