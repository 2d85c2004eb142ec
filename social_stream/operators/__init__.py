"""DataFrame-to-DataFrame steps shared by the jobs."""

from pyspark import cloudpickle

import social_stream

# Python workers on other machines get the functions themselves and need no copy of this package.
cloudpickle.register_pickle_by_value(social_stream)
