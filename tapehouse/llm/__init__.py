"""Text corpus preparation for language-model training: filtering, deduplication, search, packing and archiving.

Nothing else in the library depends on this subpackage. It requires the `llm` extra.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
