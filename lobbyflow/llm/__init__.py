"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with a BIGINT ``doc_id`` and a STRING ``text``. Unless documented
otherwise, all operators follow these rules:

* Null text is treated as empty, and texts are never truncated.
* A ``doc_id`` may be null or duplicated. Each input row is treated as a separate document.
* Empty input returns an empty result with the usual schema.
* Extra columns pass through regardless of name, except that a column added by an operator
  replaces any existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the Python code with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
