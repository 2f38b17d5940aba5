"""Versioned Parquet tables: each write is a new numbered version, visible only once complete.

A version lives in a folder of its own and may hold several datasets (for
example the store and the ids of the requests it applied). It is published
by an entry ``<root>/published/<n>`` that names the folder, written after all
datasets are complete, so a reader never sees a half-written version and a
crash leaves only an unpublished folder behind. The file ``<root>/newest``
points at the newest version, so finding it takes the same few file-system
calls however many versions there are. These small files go through the
Hadoop file system API, so the same code works on HDFS, object stores and
local disks.

A dataset may also be hash-bucketed: a version then writes only the buckets
it changed, and a manifest (one line per bucket, so its size is bounded by
the bucket count) records which version's folder holds each bucket. Large
tables that receive small updates are thus copied bucket by bucket, never
whole.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED = "published"
NEWEST = "newest"
BUCKET = "bucket"
_BUCKET_DIR = re.compile(r"^bucket=(-?\d+)$")


def hash_bucket(key: Column | str, buckets: int) -> Column:
    """Bucket number in [0, buckets) from a 64-bit hash of ``key``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _text(self, path: str) -> str:
        """A small file's text; empty when there is no such file."""
        file = self._Path(path)
        if not self._fs.exists(file):
            return ""
        stream = self._fs.open(file)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _put(self, path: str, text: str, replace: bool = False) -> None:
        stream = self._fs.create(self._Path(path), replace)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def _entry(self, version: int) -> str:
        return f"{self.root}/{PUBLISHED}/{version:010d}"

    def version_path(self, version: int) -> str:
        """The folder of a published version."""
        folder = self._text(self._entry(version))
        if not folder.endswith("\n"):
            raise FileNotFoundError(f"version {version} of {self.root} is not published")
        return f"{self.root}/{folder.strip()}"

    def is_published(self, version: int) -> bool:
        return self._text(self._entry(version)).endswith("\n")  # an entry without its line break is still being written

    def committed_versions(self) -> list[int]:
        """All published versions, by listing them; ``latest`` does without."""
        entries = self._Path(f"{self.root}/{PUBLISHED}")
        if not self._fs.exists(entries):
            return []
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(entries) if s.getLen())

    def latest(self) -> int | None:
        """The newest published version: the one the pointer names, or one published since."""
        pointer = self._text(f"{self.root}/{NEWEST}")
        version = int(pointer) if pointer.endswith("\n") else max(self.committed_versions(), default=0)
        while self.is_published(version + 1):
            version += 1
        return version or None

    def next_version(self) -> int:
        return (self.latest() or 0) + 1

    def read(self, dataset: str, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.version_path(v)}/{dataset}")

    def read_all(self, dataset: str, schema: str | None = None, versions: list[int] | None = None) -> DataFrame | None:
        """Union of ``dataset`` over the given ``versions``, or every committed one, that wrote it.

        Partitioned datasets need their ``schema``: a version without rows has no file to tell it.
        """
        folders = map(self.version_path, self.committed_versions() if versions is None else versions)
        paths = [path for path in (f"{folder}/{dataset}" for folder in folders) if self._fs.exists(self._Path(path))]
        if not paths:
            return None
        if schema is None:
            return self.spark.read.parquet(*paths)
        # Each version is read on its own so that partition folders inside it
        # (such as alarm_month=...) are discovered per version.
        frames = [self.spark.read.schema(schema).parquet(p) for p in paths]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame, allowMissingColumns=True)
        return out

    def bucket_paths(self, dataset: str, version: int | None = None) -> dict[int, str] | None:
        """Bucket number to folder for a bucketed dataset; None before its first version."""
        v = self.latest() if version is None else version
        if v is None:
            return None
        manifest = f"{self.version_path(v)}/{dataset}.buckets"
        if not self._fs.exists(self._Path(manifest)):
            return None
        # One line per bucket: bounded by the bucket count, so it is read to the driver.
        lines = (line.split("\t", 1) for line in self._text(manifest).splitlines())
        return {int(k): path for k, path in lines}

    def read_buckets(self, dataset: str, buckets=None, version: int | None = None) -> DataFrame | None:
        """A bucketed dataset (or only ``buckets`` of it) as of ``version``; None when nothing is stored."""
        paths = self.bucket_paths(dataset, version)
        if paths is None:
            return None
        wanted = [p for k, p in sorted(paths.items()) if buckets is None or k in buckets]
        if not wanted:
            return None
        return self.spark.read.parquet(*wanted)

    def has_batch(self, batch: str) -> bool:
        """Whether the newest version knows ``batch`` as taken in."""
        done = self.read_if_written("batches")
        return done is not None and not done.where(F.col("batch") == batch).isEmpty()

    def with_batch(self, batch: str) -> DataFrame:
        """The batches taken in so far and ``batch``, to be written as dataset ``batches``."""
        row = self.spark.range(1).select(F.lit(batch).alias("batch"))
        done = self.read_if_written("batches")
        return row if done is None else done.unionByName(row)

    def read_if_written(self, dataset: str) -> DataFrame | None:
        """``dataset`` of the newest version; None if that version has none."""
        latest = self.latest()
        if latest is None or not self._fs.exists(self._Path(f"{self.version_path(latest)}/{dataset}")):
            return None
        return self.read(dataset, latest)

    def write(self, version: int, datasets: dict[str, DataFrame],
              bucketed: dict[str, tuple[DataFrame | None, list[int]]] | None = None,
              writers: dict | None = None) -> str:
        """Write every dataset of ``version`` into a new folder, then publish it.

        ``bucketed`` maps a dataset to (rows with a ``bucket`` column, the
        buckets those rows replace); other buckets keep the folders the
        previous version's manifest names, and None in place of rows writes
        none. ``writers`` maps a dataset to a function ``write(path)`` for
        datasets with their own layout (for example partitioned by month).
        Fails if the version is published. Every attempt has its own folder,
        so one that was cut short is left as it is.
        """
        if self.is_published(version):
            raise FileExistsError(f"version {version} of {self.root} is already published")
        name_of_folder = f"version-{version:010d}-{uuid.uuid4().hex[:8]}"
        base = f"{self.root}/{name_of_folder}"
        for name, df in datasets.items():
            df.write.mode("error").parquet(f"{base}/{name}")
        for name, write in (writers or {}).items():
            write(f"{base}/{name}")
        for name, (df, replaced) in (bucketed or {}).items():
            written = {} if df is None else self._write_buckets(df, f"{base}/{name}")
            previous = self.bucket_paths(name) or {}
            kept = {k: p for k, p in previous.items() if k not in set(replaced) and k not in written}
            self._put(f"{base}/{name}.buckets", "".join(f"{k}\t{p}\n" for k, p in sorted({**kept, **written}.items())))
        self._put(self._entry(version), f"{name_of_folder}\n")  # fails if another writer published this version
        self._put(f"{self.root}/{NEWEST}", f"{version}\n", replace=True)
        return base

    def _write_buckets(self, df: DataFrame, folder: str) -> dict[int, str]:
        """Write rows by their ``bucket``; returns the folder of each."""
        # Rebalance groups each bucket's rows into few files and, under adaptive
        # execution, splits an oversized bucket across tasks.
        df.hint("rebalance", BUCKET).write.mode("error").partitionBy(BUCKET).parquet(folder)
        written = {}
        for status in self._fs.listStatus(self._Path(folder)):
            m = _BUCKET_DIR.match(status.getPath().getName())
            if m:
                written[int(m.group(1))] = status.getPath().toString()
            elif status.isDirectory():
                raise ValueError(f"rows without a bucket number in {status.getPath().toString()}")
        return written
