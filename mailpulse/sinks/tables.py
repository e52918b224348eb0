"""Parquet tables with keyed merges that rewrite only the parts they touch."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"


@dataclass(frozen=True)
class KeyedTable:
    """A table of rows named by ``key``, dealt into folders by a hash of the column ``bucket_by``.

    A merge first writes the folders it touches anew beside the table, then
    replaces them there.  Where it stops in the first step, nothing has
    changed.  Where it stops in the second, readers take the touched folders
    from beside the table, and the next merge finishes the step.  One merge
    may run at a time.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    bucket_by: str
    buckets: int = 64

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(self.buckets)).cast("int").alias(BUCKET)

    def _complete(self, pattern: str) -> list[str]:
        """Names of the folders of a kind that Spark marked as complete, oldest first."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path
        files = hadoop(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())
        marked = files.globStatus(hadoop(f"{self.path}/{pattern}/*/_SUCCESS")) or []
        return sorted(str(s.getPath().getParent().getName()) for s in marked)

    def _unfinished(self) -> str | None:
        """The merge whose folders are not all in place, if any."""
        placed = set(self._complete("placed"))
        left = [name for name in self._complete("merges") if name not in placed]
        return f"{self.path}/merges/{left[-1]}" if left else None

    def _stored(self) -> DataFrame | None:
        if not self._complete("merges") and not self._complete("placed"):
            return None
        unfinished = self._unfinished()
        if unfinished is None:
            return self.spark.read.parquet(f"{self.path}/rows")
        merged = self.spark.read.parquet(unfinished)
        if not self._complete("placed"):
            return merged
        touched = [r[0] for r in merged.select(BUCKET).distinct().collect()]
        return self.spark.read.parquet(f"{self.path}/rows").where(~F.col(BUCKET).isin(touched)).unionByName(merged)

    def read(self) -> DataFrame:
        """The rows as of the last complete merge."""
        stored = self._stored()
        if stored is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return stored.where(F.col(self.key[0]).isNotNull()).drop(BUCKET)

    def read_where(self, names: DataFrame) -> DataFrame:
        """Rows whose ``bucket_by`` value is in ``names``; only the folders that can hold them are read."""
        held = [r[0] for r in names.select(self._bucket()).distinct().collect()]
        rows = self._stored().where(F.col(BUCKET).isin(held) & F.col(self.key[0]).isNotNull()).drop(BUCKET)
        return rows.join(names.select(self.bucket_by).distinct(), self.bucket_by, "left_semi")

    def merge(self, updates: DataFrame, replaced: DataFrame | None = None) -> list[int]:
        """Put ``updates`` in place of the rows with the same key; returns the numbers of the folders rewritten.

        ``replaced`` may name more: all rows that agree with one of it in its
        columns go, ``bucket_by`` among them.  A key repeated inside
        ``updates`` keeps one of its (identical) rows; none may be null.
        """
        self.finish()
        fresh = updates.dropDuplicates(list(self.key))
        gone = fresh.select(*{*self.key, self.bucket_by}) if replaced is None else replaced.distinct()
        touched = sorted(r[0] for r in gone.select(self._bucket()).distinct().collect())
        if not touched:
            return []
        merged = fresh.withColumn(BUCKET, self._bucket())
        stored = self._stored()
        if stored is not None:
            merged = merged.unionByName(stored.where(F.col(BUCKET).isin(touched)).join(gone, gone.columns, "left_anti"))
        # A row without a key stands in each folder, so that one left without others is replaced too.
        marks = self.spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int")
        merged = merged.where(F.col(self.key[0]).isNotNull()).unionByName(marks, allowMissingColumns=True)
        number = len(self._complete("placed")) + 1
        name = f"{number:012d}-{uuid.uuid4().hex}"
        merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/merges/{name}")
        self.finish()
        return touched

    def finish(self) -> None:
        """Put the folders of a stopped merge in place."""
        unfinished = self._unfinished()
        if unfinished is None:
            return
        merged = self.spark.read.parquet(unfinished)
        writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BUCKET).parquet(f"{self.path}/rows")
        done = f"{self.path}/placed/{unfinished.rsplit('/', 1)[1]}"
        self.spark.createDataFrame([], "touched int").write.mode("overwrite").parquet(done)
