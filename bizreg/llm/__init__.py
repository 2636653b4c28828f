"""Text-corpus operators: deduplication, language, scoring, tokens, archives, search and secrets."""

import sys

from pyspark import cloudpickle

# The operators' code travels with their tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
