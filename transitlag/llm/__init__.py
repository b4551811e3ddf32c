"""Operators that turn raw text tables into language-model training data.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them to the tables of a dataset folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks travel with the task, so
# executors need the third-party libraries but not this package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
