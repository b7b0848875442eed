"""Keep analytical tables in sync with their sources using Apache Spark."""

import sys

from pyspark import cloudpickle

from instep.model import ColumnSpec, Table, TableSpec

__all__ = ["ColumnSpec", "Table", "TableSpec"]

# Pickle the helpers that run in Python workers by value, so that executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
