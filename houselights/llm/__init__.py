"""Prepare a text corpus for training language models: filter, deduplicate, mix and pack it.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, they all follow these rules:

- Null text is treated as empty, and text is never truncated.
- Each row is a separate document, even if the row or its id is duplicated. Null ids sort last.
- Other columns pass through, unless an output column with the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
