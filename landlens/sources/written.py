"""Reading back what a job wrote."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_written(
    spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Rows that a job wrote below a path on any file system; none if it had nothing to write."""
    try:
        return spark.read.schema(schema).format(fmt).options(**options).load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
