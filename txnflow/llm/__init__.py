"""Operators that turn web pages and documents into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

* Documents have an integer ``doc_id`` and a ``text``. Other columns pass through unchanged, regardless of
  their names, except that a result column replaces an input column of the same name. The reports (``alignment``,
  ``licenses`` and ``filter_audit``) return only their own columns.
* Duplicate rows each get the same result, and empty input produces an empty result with the usual schema.
* Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with each task, so executors need only the third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
