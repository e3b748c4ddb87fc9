"""Corpus preparation for language model training: filtering, deduplication, search and mixing.

Operators take DataFrames and select only the columns they need, so extra columns never cause name
collisions. All operators ignore rows with a null id and treat null text as an empty string.
"""

from pyspark import cloudpickle

import starblend

# Pickle the package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(starblend)
