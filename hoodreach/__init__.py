"""Neighbourhood access to care facilities, measured with Spark.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations,
``sources`` reads and writes tables, and ``plans`` and ``streaming`` compose them into jobs.
"""

import sys

from pyspark import cloudpickle

from hoodreach.settings import Category, Settings

# Pickle the few executor-side helpers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Category", "Settings"]
