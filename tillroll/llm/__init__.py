"""Operators that turn raw documents into training data for language models.

Unless documented otherwise, operators take DataFrames with ``doc_id`` and ``text`` and ignore all other columns,
regardless of name. Null text is treated as empty. Each row is a separate document, even with a null or duplicate id.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only this package's dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
