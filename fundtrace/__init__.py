"""Campaign-finance and lobbying analytics on Spark.

The functions this package hands to Python workers (XML parsing, neighbour
scoring) are shipped with the job by value, so executors need no installed copy
of the package; a cluster that installs it works the same way.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
