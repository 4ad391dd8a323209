"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

All operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``, and handle edge
cases consistently:

- Null text is treated as empty. Texts are never truncated.
- A document is identified by its ``doc_id`` and text together. A null id is valid and always sorts last.
- Duplicate rows represent the same document, and each receives the same result.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. Columns added by an operator overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
