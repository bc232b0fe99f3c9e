"""tarmac: batch and streaming flight-delay analytics on Apache Spark.

Subpackages:

* ``functions``: column expressions (record parsing, rendering, nesting);
* ``operators``: composable DataFrame operators (filters, co-group, UDFs);
* ``sources``: tables, text files, warehouse tables and message topics;
* ``plans``: the batch jobs, each a function of (spark, tables folder);
* ``streaming``: Structured Streaming jobs over message topics and landing folders.
"""

import sys

from pyspark import cloudpickle

from tarmac.session import configure

# Functions of this package that run on executors (UDFs, table functions,
# pandas map functions) are shipped by value, so executors need no copy of
# the package on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["configure"]
