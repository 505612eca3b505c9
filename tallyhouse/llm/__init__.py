"""Prepare text for language-model training: scan, filter, deduplicate, mix, shard and tokenize.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as empty, and every text is processed in full regardless of length.
- Other columns pass through and never collide with an operator's intermediate columns. An output
  column overwrites any input column with the same name.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles null ids, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
