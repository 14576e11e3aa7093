"""Operators that prepare documents and web pages as training text."""

import sys

from pyspark import cloudpickle

# Ship the operators' helpers with the tasks, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
