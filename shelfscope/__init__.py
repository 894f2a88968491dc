"""shelfscope: retail sales analytics on Spark DataFrames.

Profiles and cleans dirty sales measures, discovers hierarchies among dimension
columns, answers year-over-year (YoY) sales questions, and repairs unreliable
key/value filter requests by fuzzy matching them against a catalogue of valid
options. Every operator takes and returns lazy DataFrames.
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run inside tasks (output parsing, similarity
# scoring) are shipped by value, so executors need no installed copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
