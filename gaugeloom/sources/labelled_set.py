"""Read and write the labelled training set as JSON Lines on any file system or object store that Spark supports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.schemas import TRAINING_RECORDS
from gaugeloom.sources.folders import VERSION_PREFIX, Folder

# ``line_no`` is optional. It identifies a record and breaks ties between equal timestamps.
LINE_SCHEMA = "line_no bigint, machine_id string, valeur double, timestamp string, type_capteur string, label bigint"


def write_labelled_set(records: DataFrame, path: str, keep_older: bool = False) -> None:
    """Write one JSON object per record. The new version supersedes the one at ``path`` only once fully written.

    Older versions are then hidden, so that a plain JSON reader sees only the new one. With ``keep_older`` they stay in
    place for jobs still reading them. This suits object stores, where hiding them would require a copy.
    """
    columns = [name for name in TRAINING_RECORDS.columns if name in records.columns]
    output_df = records.select(*columns).withColumnRenamed("ts_text", "timestamp")
    folder = Folder(records.sparkSession, path)
    version = folder.publish_version(output_df.write.json)
    if not keep_older:
        folder.hide_versions_before(version)


def read_labelled_set(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version at ``path``, or plain JSON Lines files if the path is unversioned.

    A missing ``line_no`` is generated from the record's position in the files. A malformed line is parsed as nulls.
    """
    folder = Folder(spark, path)
    source_dir = (
        folder.version(folder.newest_version())
        if folder.numbers(VERSION_PREFIX)
        else folder
    )
    raw_df = spark.read.schema(LINE_SCHEMA).json(source_dir.path)
    numbered_df = raw_df.withColumn(
        "line_no", F.coalesce("line_no", F.monotonically_increasing_id())
    )
    return numbered_df.withColumnRenamed("timestamp", "ts_text")
