"""Durable round state for iterative graph jobs.

Every round of a table is written to a folder of its own attempt,
``<name>/round=<k>/attempt=<id>``.  Spark adds the ``_SUCCESS`` file to a folder only after all of
its data files stand there, and only attempts with that file are read.  A job restarted with the
same state folder finds the last complete round and carries on from there; what an attempt left
behind that died while writing, or while its files were moved into place, is never read.

Small per-round figures (frontier sizes, counts of changed vertices) are collected while the
round is written, with :meth:`DataFrame.observe`, so a round costs one Spark job.  A resumed
run recomputes the figures of its last round from the stored table.

Writing each round also cuts the query lineage, so plans stay small however many rounds a
job runs, and a lost executor costs at most the current round.  The folder lives below the
cluster's ``spark.checkpoint.dir``, which is shared storage on a real cluster.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import freed_shuffles, new_state_dir
from ..sources.tables import fingerprint


def _child(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


class RoundStore:
    """Round tables of one run of an iterative job.

    ``metrics`` maps a table name to named row predicates (``{"active": F.col("delta") > tol}``) or whole numbers;
    the number of rows satisfying each, or the sum, is observed whenever a round of that table is written.

    A ``state_dir`` is bound to the ``params`` and ``edges`` it was first used with: going on with another
    graph or source raises ``ValueError``.  Limits on the number of rounds are no such parameters, so a
    run that one stopped can go on with a higher one.
    """

    def __init__(self, spark: SparkSession, job: str, state_dir: str | None = None,
                 params: dict | None = None, metrics: dict[str, dict[str, Column]] | None = None,
                 edges: DataFrame | None = None):
        self.spark = spark
        self.job = job
        self.dir = state_dir or new_state_dir(spark, job)
        self.metrics = metrics or {}
        self._stats: dict[tuple[str, int], dict] = {}
        self._schemas: dict = {}
        # A folder made just now holds nothing to look for, and nobody can have used it for another graph.
        self._folders = self._complete() if state_dir else {}
        if state_dir:
            self._check_params((params or {}) | ({"edges": fingerprint(edges)} if edges is not None else {}))

    def _hadoop_path(self, path: str):
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        found = jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(conf)

    def _check_params(self, params: dict) -> None:
        """Refuse a folder that holds the rounds of another graph, source or setting."""
        text = json.dumps(params, sort_keys=True, default=str)
        path, files = self._hadoop_path(_child(self.dir, "_params.json"))
        if not files.exists(path):
            if self._folders:
                raise ValueError(f"state folder {self.dir} does not say which run it belongs to")
            out = files.create(path, False)
            out.write(bytearray(text.encode("utf-8")))
            out.close()
            return
        stream = files.open(path)
        recorded = bytes(stream.readAllBytes()).decode("utf-8")
        stream.close()
        if recorded != text:
            raise ValueError(f"state folder {self.dir} belongs to a run with other parameters: {recorded}")

    def _path(self, name: str) -> str:
        return _child(self.dir, name)

    def _complete(self) -> dict[tuple[str, int], str]:
        """Folders of the complete rounds that the state folder holds, by table and round."""
        pattern, files = self._hadoop_path(_child(self.dir, "*/round=*/attempt=*/_SUCCESS"))
        found = {}
        for status in files.globStatus(pattern) or []:
            folder = status.getPath().getParent()
            round_no = int(folder.getParent().getName().removeprefix("round="))
            found[folder.getParent().getParent().getName(), round_no] = folder.toString()
        return found

    def rounds(self, name: str) -> list[int]:
        """Complete rounds of table ``name``, ascending."""
        return sorted(r for table, r in self._folders if table == name)

    def tables(self, round_no: int) -> set[str]:
        """Names of the tables that have round ``round_no`` complete."""
        return {table for table, r in self._folders if r == round_no}

    def last_round(self, name: str) -> int | None:
        r = self.rounds(name)
        return r[-1] if r else None

    def commit(self, round_no: int, name: str, df: DataFrame) -> dict:
        """Append ``df`` as round ``round_no`` of table ``name``; return its observed figures."""
        metrics = self.metrics.get(name, {})
        obs, out = None, df
        if metrics:
            obs = Observation(f"{self.job}-{name}-{round_no}-{uuid.uuid4().hex[:6]}")
            out = out.observe(obs, *[F.sum(pred.cast("bigint")).alias(k) for k, pred in metrics.items()])
        folder = _child(self._path(name), f"round={round_no}/attempt={uuid.uuid4().hex[:12]}")
        with freed_shuffles(self.spark):
            out.write.parquet(folder)
        self._folders[name, round_no] = folder
        self._schemas.setdefault(name, df.schema)
        seen = obs.get if obs else {}
        stats = {k: int(seen.get(k) or 0) for k in metrics}
        self._stats[(name, round_no)] = stats
        return stats

    def stats(self, name: str, round_no: int) -> dict:
        """Observed figures of a round; recomputed from the stored table after a restart."""
        key = (name, round_no)
        if key not in self._stats:
            metrics = self.metrics.get(name, {})
            row = self.read(name, round_no).agg(*[F.sum(pred.cast("bigint")).alias(k) for k, pred in metrics.items()]).first()
            self._stats[key] = {k: int(row[k] or 0) for k in metrics}
        return self._stats[key]

    def read(self, name: str, round_no: int) -> DataFrame:
        """One round of table ``name``, read from its own folder (no listing of the other rounds)."""
        reader = self.spark.read
        if name in self._schemas:
            # The schema is known from the write, so no file footers need reading.
            reader = reader.schema(self._schemas[name])
        return reader.parquet(self._folders[name, round_no])

    def read_all(self, name: str) -> DataFrame:
        """All complete rounds of table ``name`` with their ``round`` column."""
        folders = [self._folders[name, r] for r in self.rounds(name)]
        df = self.spark.read.option("basePath", self._path(name)).parquet(*folders).drop("attempt")
        return df.withColumn("round", F.col("round").cast("bigint"))

    def read_all_or_none(self, name: str) -> DataFrame | None:
        """As :meth:`read_all`, or None when ``name`` has no complete round."""
        return self.read_all(name) if self.rounds(name) else None
