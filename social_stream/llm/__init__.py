"""Operators that prepare text corpora for training language models."""

from pyspark import cloudpickle

import social_stream

# Functions travel to the workers with their code, so that workers need no copy of the library.
cloudpickle.register_pickle_by_value(social_stream)
