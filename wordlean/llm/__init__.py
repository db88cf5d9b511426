"""Operators that prepare a text corpus for training language models.

A document DataFrame has the columns ``doc_id`` and ``text``. Unless documented otherwise, an
operator returns every input row with its result columns appended. Other columns pass through, but
are overwritten by result columns of the same name. Empty input produces empty output.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
