"""Operators for preparing language-model training text, on documents of any number and length.

Functions that run on executors are sent to them by value, so only the driver
needs this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
