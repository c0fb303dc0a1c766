"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Task code is pickled by value and shipped with each job, so executors need the third-party libraries but not dunlake.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
