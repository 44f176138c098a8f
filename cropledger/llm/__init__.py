"""Operators that turn a corpus into LLM training data. See this package's ``README.md`` for a list.

Nothing else in the library depends on this package. Its code is pickled by value and serialized with
the tasks that use it, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
