"""shelfwise: Spark jobs that turn crawled shop listings into a versioned laptop catalogue and market reports."""

import sys

from pyspark import cloudpickle

# The few Python functions that run inside tasks (the HTML parser and the
# screen-size scorer) are shipped to executors by value, so workers need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
