"""Operators that prepare text, vectors and web pages as training data for language models.

Functions that run inside Python workers are sent to them by value, so the
package need not be installed on a cluster's executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
