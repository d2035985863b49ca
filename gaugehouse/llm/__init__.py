"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they all handle edge cases the same way:

* Null text is treated as an empty string, and text is never truncated.
* A null ``doc_id`` is treated as a regular id. Duplicate rows and rows that share an id each get
  the result for their own text.
* Extra columns never cause name conflicts. Filters and text transforms pass them through.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
