"""Operators that prepare a text corpus for training language models. See the README in this directory.

Unless documented otherwise, operators pass their input columns through, and an added column overwrites
an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
