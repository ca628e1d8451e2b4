"""Python functions over one column, run on Arrow batches inside Spark's tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def column_function(fn: Callable[[list], list[list]], schema: str) -> Callable[[Column], Column]:
    """A column expression that returns a struct of ``schema``. ``fn`` gets the values of one
    Arrow batch and returns one list or Arrow array per field, each as long as the batch."""
    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = fn(batch.to_pylist())
            columns = [
                v if isinstance(v, pa.Array) else pa.array(v, type=to_arrow_type(f.dataType))
                for v, f in zip(values, fields, strict=True)]
            yield pa.StructArray.from_arrays(columns, names=fields.names)

    # Marked as non-deterministic, Spark evaluates it once however many fields are read.
    return F.arrow_udf(run, fields).asNondeterministic()


def free_name(df: DataFrame) -> str:
    """A column name that ``df`` cannot already have."""
    return f"_{uuid.uuid4().hex}"


def with_result(df: DataFrame, function: Callable[[Column], Column], column: str) -> tuple[DataFrame, str]:
    """``df`` and one more column holding ``function`` of ``column``, and that column's name."""
    name = free_name(df)
    return df.withColumn(name, function(F.col(f"`{column}`"))), name
