"""Prepare a text corpus for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text``, and processes texts
without truncation. Unless its docstring says otherwise:

- other columns are ignored, whatever their names;
- a null text is treated as empty;
- the result has one row per input row, so an empty table gives an empty result;
- duplicate rows (same id and text) all get the same result;
- a null id is preserved, and sorts after every other id where order matters.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
