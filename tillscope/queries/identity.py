"""Entity resolution queries for item codes and supplier names."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import identity
from tillscope.queries import dataset


def item_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item codes that are linked by shared barcodes, directly or transitively."""
    return identity.group_items_by_shared_barcode(dataset.sales(spark, data_dir))


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely variants of a supplier's name, which split its health score and are counted as its peers."""
    return identity.find_similar_supplier_names(dataset.sales(spark, data_dir))
