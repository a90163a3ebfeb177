"""Turn raw registry exports and sales files into a dimensional warehouse with Spark.

Functions of this package that run inside Spark tasks (pandas UDFs and
grouped-map functions) are pickled by value, so executors do not need the
package installed; on a cluster it can still be shipped with ``--py-files``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
