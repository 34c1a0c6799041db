"""Versioned model storage as Parquet tables.

Layout under a store root::

    <root>/<kind>/state/v<first>-<last>-<id>/         Parquet table of the states of versions
                                                      first..last, with a ``version`` column
    <root>/<kind>/meta/version=<batch_id>/part-0.json one metadata record per version, naming
                                                      its segment, written after the state

All metadata and all states are read as one table each, however many versions there are.

A version counts as complete only once its metadata exists, so a reader that
asks for "the newest complete version below b" never sees a half-written
state. Segments are immutable: rewriting a version (a replayed batch) writes a
new segment with the same content, recomputed from the same older version,
and then replaces that version's metadata folder to name it.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

META_SCHEMA = "kind string, batch_id bigint, batches_seen bigint, rows_seen bigint, config string"


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _segment_path(self, kind: str, segment: str) -> str:
        return os.path.join(self.root, kind, "state", segment)

    def _meta_root(self, kind: str) -> str:
        return os.path.join(self.root, kind, "meta")

    def write_many(self, kind: str, states: DataFrame, metas: list[tuple[int, int, int]], config: dict) -> None:
        """Write several versions: ``states`` carries a ``version`` column (the batch id).

        ``metas`` lists ``(batch_id, batches_seen, rows_seen)`` in batch order.
        The states go to a new, immutable segment folder in one job (they are
        model-sized); then the metadata records are written, a small file per
        version, naming that segment. A version without a metadata record is not
        complete, so readers never see a half-written state.
        """
        if not metas:
            return
        segment = f"v{int(metas[0][0])}-{int(metas[-1][0])}-{uuid.uuid4().hex[:12]}"
        states.coalesce(1).write.mode("errorifexists").parquet(self._segment_path(kind, segment))
        text = json.dumps(config, sort_keys=True)
        for b, seen, n in metas:
            self._write_record(os.path.join(self._meta_root(kind), f"version={int(b)}"), {
                "kind": kind, "batch_id": int(b), "batches_seen": int(seen), "rows_seen": int(n), "config": text, "segment": segment})

    def _write_record(self, folder: str, record: dict) -> None:
        """Write a record under a name that readers pass over, then rename it."""
        unfinished, path = (self._path(os.path.join(folder, name)) for name in (f"_{uuid.uuid4().hex}", "part-0.json"))
        stream = self._fs.create(unfinished, True)
        try:
            stream.write(bytearray(json.dumps(record).encode()))
        finally:
            stream.close()
        # without a record the version is incomplete for a moment, never half-written
        if self._fs.exists(path):
            self._fs.delete(path, False)
        self._fs.rename(unfinished, path)

    def complete_ids(self, kind: str) -> list[int]:
        """Batch ids of the complete versions, ascending."""
        return [b for b in self._listed_ids(kind) if self._fs.exists(self._record_path(kind, b))]

    def _listed_ids(self, kind: str) -> list[int]:
        """Batch ids that have a metadata folder, from one listing; the newest may be unfinished."""
        found = self._fs.globStatus(self._path(os.path.join(self._meta_root(kind), "version=*"))) or []
        return sorted(int(st.getPath().getName().split("=", 1)[1]) for st in found)

    def _record_path(self, kind: str, batch_id: int):
        return self._path(os.path.join(self._meta_root(kind), f"version={int(batch_id)}", "part-0.json"))

    def _read_meta(self, kind: str, batch_id: int) -> dict:
        stream = self._fs.open(self._record_path(kind, batch_id))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text.strip().splitlines()[0])

    def records(self, kind: str) -> DataFrame:
        """The metadata records of all complete versions, with their segments, from one read."""
        schema = META_SCHEMA + ", segment string, version bigint"
        if self.latest(kind) is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(self._meta_root(kind))

    def versions(self, kind: str) -> list[dict]:
        """Metadata of every complete version, by batch id."""
        return [r.asDict() for r in self.records(kind).orderBy("batch_id").collect()]

    def metadata(self, kind: str) -> DataFrame:
        """All complete versions of ``kind``: ``(kind, batch_id, batches_seen, rows_seen, config)``."""
        return self.records(kind).drop("segment", "version")

    def latest(self, kind: str, below: int | None = None, batches_seen: int | None = None):
        """Metadata of the newest complete version, optionally below a batch id or with a
        given ``batches_seen``; None when there is none. Reads one metadata record
        unless a ``batches_seen`` has to be matched."""
        if batches_seen is None:
            ids = reversed(self._listed_ids(kind))
            return next((self._read_meta(kind, b) for b in ids
                         if (below is None or b < below) and self._fs.exists(self._record_path(kind, b))), None)
        found = self.records(kind).where(F.col("batches_seen") == batches_seen)
        if below is not None:
            found = found.where(F.col("batch_id") < below)
        row = found.orderBy(F.col("batch_id").desc()).first()
        return row.asDict() if row else None

    def read_versions(self, kind: str) -> DataFrame:
        """Every complete version's state in one table, with its ``version`` column.

        Of the rows in all segments, those count that lie in the segment which
        their version's metadata names (a version rewritten later has a newer one).
        """
        segment = F.element_at(F.split("_metadata.file_path", "/"), -2)
        states = self.spark.read.parquet(self._segment_path(kind, "*")).withColumn("segment", segment)
        return states.join(self.records(kind).select("version", "segment"), ["version", "segment"]).drop("segment")

    def read_state(self, kind: str, batch_id: int) -> DataFrame:
        """The state of one complete version (without its ``version`` column)."""
        if not self._fs.exists(self._record_path(kind, batch_id)):
            raise ValueError(f"no complete version {batch_id} of {kind}")
        meta = self._read_meta(kind, batch_id)
        seg = self.spark.read.parquet(self._segment_path(kind, meta["segment"]))
        return seg.where(F.col("version") == int(batch_id)).drop("version")
