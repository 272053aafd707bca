"""Text preparation for language-model training: archives, filtering, deduplication and mixing.

Document operators accept any DataFrame with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, rows with a null or duplicate ``doc_id`` are
processed normally, and empty input produces empty output. Extra columns pass through regardless of
name, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
