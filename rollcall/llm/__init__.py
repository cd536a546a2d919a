"""Operators for preparing large text and vector collections for model training.

Functions that run on executors are pickled by value, so workers need this
package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
