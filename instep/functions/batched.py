"""Apply row-level Python functions to columns through Arrow UDFs."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_values(func: Callable[..., Any], return_type: str, *cols: Column) -> Column:
    """Apply `func` to `cols` row by row. Only these columns are serialized to Python."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def map_batch(*batches: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *(b.to_pylist() for b in batches))), arrow_type)

    return F.arrow_udf(map_batch, data_type)(*cols)
