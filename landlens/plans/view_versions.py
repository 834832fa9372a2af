"""District price views published in versions.

Every version has a folder of its own, and the ledger names it once it is
whole. New readers take the latest version; those that have an earlier one open
keep it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landlens.ledger import Ledger
from landlens.schema import DISTRICT_VIEW_SCHEMA
from landlens.sinks import write_view
from landlens.sources.tables import read_batch_view


def publish_version(view: DataFrame, base: str, version: int) -> bool:
    """Publish a district view as a version; a view without rows is not published (False)."""
    spark = view.sparkSession
    ledger = Ledger(spark, base)
    folder = ledger.new_folder()
    write_view(view, folder)
    # The written rows are asked, so that the view is worked out once.
    if spark.read.text(folder).isEmpty():
        return False
    ledger.finish(folder, spark.createDataFrame([(version,)], "version int"))
    return True


def current_view(spark: SparkSession, base: str) -> DataFrame:
    """The latest version, as its files are now; no rows if none was published."""
    versions = {int(name): folder for folder, names in Ledger(spark, base).folders().items() for name in names}
    if not versions:
        return spark.createDataFrame([], DISTRICT_VIEW_SCHEMA)
    return read_batch_view(spark, versions[max(versions)])
