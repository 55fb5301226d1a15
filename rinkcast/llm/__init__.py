"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with a ``doc_id`` (long) and a ``text`` (string). Reporting
operators return only their result columns. Operators that filter or rewrite documents preserve the
input columns, regardless of their names. An empty input gives an empty result.
"""

from pyspark import cloudpickle

import rinkcast

# Pickle functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(rinkcast)
