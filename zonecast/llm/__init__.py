"""Prepare a text corpus for language-model training: deduplication, filtering and tokenisation.

Every operator takes a DataFrame of documents with an integer ``doc_id``, a string ``text`` and any
other columns. Unless an operator documents otherwise, edge cases are handled as follows:

- Null text is treated as empty. Text is never truncated.
- A null ``doc_id`` is preserved, and sorts last where order matters.
- Ids need not be unique. Rows with the same id and text are one document and each gets its result.
- Empty input produces an empty DataFrame with the usual output schema.
- Extra columns never affect results. A column with the same name as an output is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
