"""Drop lines that an earlier document already has, keeping what was seen in levelled sorted runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camwatch.llm.common import map_arrow, stored

WHITE = b" \t\n\x0b\x0c\r"
SHORTEST = 10
KEY = ["k1", "k2"]


class LineRuns:
    """Hashes of all lines seen so far, each with the smallest doc_id that holds it.

    Every batch adds one run at level 0: a table sorted by hash. When a level holds
    ``fanout`` runs they are merged into one run of the next level, so a batch is
    compared with few runs however many came before, and each hash is rewritten only
    once per level. Batches must come in ascending order of doc_id.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch's lines (k1, k2, doc_id); returns (k1, k2, owner) of those held by another document too."""
        batch = lines.groupBy(*KEY).agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        seen = [run.select(*KEY, F.col("doc_id").alias("owner")) for level in self.levels for run in level]
        if seen:
            earlier = seen[0]
            for run in seen[1:]:
                earlier = earlier.unionByName(run)  # a hash is in one run only
            batch = batch.join(earlier, KEY, "left")
        else:
            batch = batch.withColumn("owner", F.lit(None).cast("long"))
        batch = self._write(batch)
        self._push(0, batch.where("owner is null").select(*KEY, "doc_id"))
        return batch.where("owner is not null or last > doc_id").select(*KEY, F.coalesce("owner", "doc_id").alias("owner"))

    def _push(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(run)
        if len(runs) == self.fanout:
            merged = runs[0]
            for other in runs[1:]:
                merged = merged.unionByName(other)
            self.levels[level] = []
            self._push(level + 1, self._write(merged))

    def _write(self, run: DataFrame) -> DataFrame:
        return stored(run.repartition(*KEY).sortWithinPartitions(*KEY), "line-run")


def drop_repeated_lines(docs: DataFrame, batches: int = 4) -> DataFrame:
    """Rows of ``docs`` with n_lines, n_dropped, and text without lines that an earlier document holds.

    Lines are what \\n separates. Two lines are equal when they are so after stripping ASCII white
    space at both ends and lower-casing A-Z. Of an equal line with at least ten characters, only
    the document with the smallest doc_id keeps its copies, all of them; shorter lines always stay.

    Documents are taken in ``batches`` ranges of doc_id, in ascending order. Null texts have one
    empty line and stay null. Rows without doc_id stay whole and make no other row lose a line.
    Rows that repeat a doc_id count as one document. Columns n_lines and n_dropped of ``docs``, if
    any, are replaced; all others stay.
    """
    spark = docs.sparkSession
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(docs.where("doc_id is not null").select(F.percentile_approx("doc_id", shares)).first()[0] or [])) if shares else []
    runs, shared = LineRuns(spark), []
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = docs.where("doc_id is not null")
        batch = batch if low is None else batch.where(F.col("doc_id") > low)
        batch = batch if high is None else batch.where(F.col("doc_id") <= high)
        shared.append(runs.add(_lines(batch)))
    repeated = shared[0]
    for more in shared[1:]:
        repeated = repeated.unionByName(more)
    lost = (_lines(docs.where("doc_id is not null")).join(repeated.distinct(), KEY).where("doc_id <> owner")
            .groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias("lost_lines")))
    kept = F.arrow_udf(_without, "struct<text:string,n_lines:long,n_dropped:long>")("text", "lost_lines")
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return (docs.select("doc_id", "text", F.struct(*others).alias("row")).join(lost, "doc_id", "left")
            .select("row", kept.alias("kept"))
            .select(*[F.col("kept.text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c in others or c == "text"],
                    "kept.n_lines", "kept.n_dropped"))


def _key(line: bytes) -> bytes | None:
    """Hash of a line's compared form, or None if that is too short to count."""
    line = line.strip(WHITE).lower()
    if len(line) < SHORTEST or len(line) < 4 * SHORTEST and len(line.decode()) < SHORTEST:
        return None
    return xxhash.xxh3_128_digest(line)


def _lines(docs: DataFrame) -> DataFrame:
    """(k1, k2, doc_id): the distinct line hashes of each document."""
    def hashes(batch: pa.RecordBatch) -> dict | None:
        ids, keys = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            own = {_key(line) for line in (text or b"").split(b"\n")} - {None}
            keys += own
            ids += [doc_id] * len(own)
        if not ids:
            return None
        halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
        return {"k1": pa.array(halves[:, 0]), "k2": pa.array(halves[:, 1]), "doc_id": ids}

    return map_arrow(docs.select("doc_id", "text"), hashes, "k1 long, k2 long, doc_id long")


def _without(texts: pa.Array, lost: pa.Array) -> pa.Array:
    out, before, dropped = [], [], []
    for text, keys in zip(texts.cast(pa.binary()).to_pylist(), lost.to_pylist()):
        lines = (text or b"").split(b"\n")
        gone = {np.array([k["k1"], k["k2"]], np.int64).tobytes() for k in keys or ()}
        stay = [line for line in lines if _key(line) not in gone] if gone else lines
        before.append(len(lines))
        dropped.append(len(lines) - len(stay))
        out.append(None if text is None else b"\n".join(stay))
    return pa.StructArray.from_arrays([pa.array(out, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()),
                                       pa.array(dropped, pa.int64())], names=["text", "n_lines", "n_dropped"])
