"""Operators that prepare text for training language models.

Functions that run on executors are shipped with their job, so executors need Python with numpy
and pyarrow, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
