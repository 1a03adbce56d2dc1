"""Prepare a table of documents for training language models: filter, deduplicate, score, mix, encode, shard.

Documents have a bigint ``doc_id`` and a string ``text``. Unless documented otherwise, operators follow these rules:

- null text is treated as empty, and text is never truncated on read;
- each row is a document, even if its ``doc_id`` is null or the row is a duplicate;
- other columns pass through, and output columns overwrite input columns of the same name;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
