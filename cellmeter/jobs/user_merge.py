"""Merge a change data capture (CDC) feed of inserts, updates and deletes into the user metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter import schemas
from cellmeter.operators.skew import skew_aware_join
from cellmeter.operators.users import DELETE, get_latest_changes
from cellmeter.sources.partitioned import create_empty_df
from cellmeter.sources.tables import ParquetTable
from cellmeter.sources.upsert import BUCKETS, MergeOnReadTable


class UserStore:
    """User records, each stored with the CDC metadata of the change that produced it.

    Deletes are kept as tombstones, so an older change that arrives late cannot restore a deleted
    device. The result does not depend on how the feed is batched, ordered or replayed.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self._rows = MergeOnReadTable(
            spark, f"{path}/rows", schemas.USER_CHANGE, "id", _fold, buckets
        )
        self.rejected = ParquetTable(spark, f"{path}/rejected", schemas.USER_CHANGE)

    def seed(self, users: DataFrame) -> None:
        """Load the initial user snapshot that precedes all changes. Repeated calls are no-ops."""
        empty_changes = create_empty_df(users.sparkSession, schemas.USER_CHANGE)
        self._rows.add(
            empty_changes.unionByName(users, allowMissingColumns=True), "seed"
        )

    def apply(self, changes: DataFrame, batch_id: str) -> None:
        """Merge a batch of changes, quarantining those with a null id in ``rejected``."""
        self.rejected.append_once(changes.filter(F.col("id").isNull()), batch_id)
        self._rows.add(get_latest_changes(changes), batch_id)

    def read(self) -> DataFrame:
        return (
            self._rows.read()
            .filter(~F.col("op").eqNullSafe(DELETE))
            .select(*schemas.USER.names)
        )


def _fold(rows: DataFrame) -> DataFrame:
    is_change = F.col("change_id").isNotNull()
    latest_changes = get_latest_changes(rows.filter(is_change))
    unchanged_users = skew_aware_join(
        rows.filter(~is_change), latest_changes.select("id"), "id", "left_anti"
    )
    return unchanged_users.unionByName(latest_changes)
