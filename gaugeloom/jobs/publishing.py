"""Publish the labelled set, the stored readings and the model to an object store."""

from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.jobs import training
from gaugeloom.operators.forest import Forest
from gaugeloom.schemas import READINGS
from gaugeloom.sources.labelled_set import read_labelled_set, write_labelled_set
from gaugeloom.sources.tables import publish_snapshot, read_parquet


class ObjectStore(NamedTuple):
    """An object store location or directory. Requires atomic file writes, but not atomic directory renames.

    A new version supersedes the previous one only once it is fully written. Older versions are left untouched, so
    readers always see a complete snapshot, even during a publish or after a failed one.
    """

    spark: SparkSession
    address: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        address: str,
        hadoop_conf: Mapping[str, str] | None = None,
    ) -> "ObjectStore":
        """Open a store, applying Hadoop client settings such as ``fs.s3a.access.key``."""
        for key, value in (hadoop_conf or {}).items():
            spark._jsc.hadoopConfiguration().set(key, value)
        return cls(spark, address.rstrip("/"))

    @property
    def model_path(self) -> str:
        """Path from which the scoring stream loads the published model."""
        return f"{self.address}/model"

    def labelled_set(self) -> DataFrame:
        """Read the published labelled set."""
        return read_labelled_set(self.spark, f"{self.address}/set")

    def readings(self) -> DataFrame:
        """Read the published readings."""
        return read_parquet(self.spark, f"{self.address}/readings", READINGS)

    def publish_set(self, records: DataFrame) -> None:
        """Publish labelled records as JSON Lines."""
        write_labelled_set(records, f"{self.address}/set", keep_older=True)

    def publish_readings(self, readings: DataFrame) -> None:
        """Publish readings as a Parquet table partitioned by day."""
        publish_snapshot(readings, f"{self.address}/readings", READINGS)

    def publish(
        self, records: DataFrame, readings: DataFrame, forest: Forest = Forest()
    ) -> dict[str, Any]:
        """Publish the records and readings, then a model trained on the published set. Return the training report."""
        self.publish_set(records)
        self.publish_readings(readings)
        return training.train(
            self.spark, f"{self.address}/set", self.model_path, forest
        ).report
