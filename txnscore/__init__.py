"""Customer risk scoring from raw transactions on Apache Spark.

Package layers, from lowest to highest:

- ``functions``: column expressions.
- ``operators``: DataFrame transformations.
- ``sources``: readers and writers.
- ``models``: preprocessing, classifiers, tuning and model storage.
- ``plans`` and ``streaming``: end-to-end jobs that read an input and write to an output directory.
- ``queries``: predefined queries that run the layers above on a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
