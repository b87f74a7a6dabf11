"""Preparation of text corpora for language-model training: filters, scorers, deduplication and mixing."""

import sys

from pyspark import cloudpickle

# Functions travel to the workers with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
