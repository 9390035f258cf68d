"""Text corpus preparation for LLM training: scoring, filtering, deduplication and mixing.

All operators follow these conventions, in addition to those in their own docstrings:

- Null text is treated as an empty string, and empty input produces empty output.
- Ids may be duplicated or missing. Every input row, including duplicates, is a separate document.
- Input columns pass through regardless of name, unless an output column with the same name
  overwrites them.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns
  that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
