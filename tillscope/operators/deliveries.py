"""Deduplicate deliveries: versions of a store-day's sales that may arrive late, more than once or in parts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillscope.operators.frames import aggregate
from tillscope.operators.joins import lookup_join, materialize_with_join_hint
from tillscope.schema import STORE_DAY_KEY

# Versions are ordered by send time, with ties going to the latest arrival.
VERSION_COLUMNS = ("sent_at", "delivery_id")


def get_latest_lines(deliveries: DataFrame) -> DataFrame:
    """Return the lines of the latest version of each store-day, deduplicating replayed rows.

    Applying this incrementally, to its own output plus new deliveries, gives the same result as processing
    all deliveries at once, so the result does not depend on the order or batching of a feed.
    """
    versions = deliveries.select(*STORE_DAY_KEY, *VERSION_COLUMNS).distinct()
    latest_versions = aggregate(
        versions, STORE_DAY_KEY, newest=F.max(struct(*VERSION_COLUMNS))
    )
    version_lookup = materialize_with_join_hint(
        latest_versions.select(*STORE_DAY_KEY, "newest.*")
    )
    # Deduplicate first so that a heavily replayed line contributes only one row to the join.
    return lookup_join(
        deliveries.distinct(),
        version_lookup,
        [*STORE_DAY_KEY, *VERSION_COLUMNS],
        "inner",
    )
