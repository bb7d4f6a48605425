"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, and some operators also
read ``lang`` and ``source``. Throughout this package, a *word* is a run of characters other than space, tab, line
feed, vertical tab, form feed and carriage return. Null text contains no words.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
