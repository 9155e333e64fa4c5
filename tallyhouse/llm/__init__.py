"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Its operators share these conventions:

* Documents have `doc_id` and `text` columns. Null text is treated as an empty string.
* Extra columns never affect a result, regardless of their names. An operator that adds columns
  overwrites those of the same name and passes all others through unchanged.
* Empty input produces an empty result with the same output schema.
* Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only
  requires rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
