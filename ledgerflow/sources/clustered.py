"""Tables whose files are clustered by a key, so that joins on the key don't shuffle them.

Spark takes the clustering from a table's declaration, not from its files. The table is
therefore declared in the session's catalog over its folder before each use. The folder
stays the table: a new session, with a catalog of its own, finds the same rows there.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class ClusteredTable:
    """A table at `path`, in folders by the column `partition`, each in `buckets` parts by `key`.

    `partition` is the last field of `schema`. Every folder holds one file a bucket, so
    `buckets` should give files of some 100 MB. The number is part of the folder's name:
    read with another one, the same files would lose rows.
    """

    root: str
    schema: T.StructType
    partition: str
    key: str
    buckets: int

    @property
    def path(self) -> str:
        return f"{self.root}-{self.buckets}-buckets"

    def _declared(self, spark: SparkSession, overwrite: str) -> str:
        """Name of the table in the session's catalog, which knows all of its folders."""
        name = f"clustered_{overwrite}_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        folder = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode '{overwrite}') PARTITIONED BY (`{self.partition}`) "
            f"CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        spark.catalog.refreshTable(name)
        return name

    def _insert(self, df: DataFrame, overwrite: str) -> None:
        rows = df.select(*self.schema.names).repartition(self.buckets, self.key)
        rows.write.mode("overwrite").insertInto(self._declared(df.sparkSession, overwrite))

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows; none if nothing was written yet."""
        return spark.table(self._declared(spark, "static"))

    def replace(self, df: DataFrame) -> None:
        """Make the table hold exactly the rows of `df`."""
        self._insert(df, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace the partitions that `df` has rows for; the others keep their files."""
        self._insert(df, "dynamic")

    def empty_partition(self, spark: SparkSession, value: object) -> None:
        """Remove all rows of one partition."""
        name = self._declared(spark, "static")
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.schema if f.name != self.partition)
        spark.sql(f"INSERT OVERWRITE {name} PARTITION (`{self.partition}` = '{value}') SELECT {nothing} WHERE false")
