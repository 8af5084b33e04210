"""Operators that turn a web crawl into training data for language models.

See README.md in this directory for the list. Nothing else in chartlake depends on this package.

All document operators read the `doc_id` and `text` columns and handle edge cases consistently: null
text is treated as empty, a null id is a valid id, duplicate rows are separate documents, empty
input produces empty output, and other columns never collide with internal ones.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need chartlake installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
