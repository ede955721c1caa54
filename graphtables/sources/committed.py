"""Sets of tables that change together.

Every write puts its tables into folders of its own and then adds one small list of them to
``_versions``.  Readers follow the newest list, so they see all tables of a write or none, and what a
stopped write left behind is never read.  Each list also names the input it was made from: writing the same
input again changes nothing.  Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class CommittedTables:
    """The tables below the folder ``root``, which need not exist before the first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _hadoop_path(self, name: str):
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(conf)

    def newest(self) -> dict | None:
        """``version``, ``source`` and ``folders`` of the newest complete write."""
        pattern, files = self._hadoop_path("_versions/*.json")
        lists = sorted((status.getPath() for status in files.globStatus(pattern) or []), key=lambda path: path.getName())
        if not lists:
            return None
        stream = files.open(lists[-1])
        content = bytes(stream.readAllBytes()).decode("utf-8")
        stream.close()
        return json.loads(content)

    def read(self, name: str) -> DataFrame | None:
        """The table as of the newest complete write, None before the first."""
        newest = self.newest()
        return newest and self.spark.read.parquet(f"{self.root}/{newest['folders'][name]}")

    def write(self, source: list, tables: Callable[[], dict[str, DataFrame]]) -> bool:
        """Write the tables made from ``source`` unless the newest version comes from just that.

        Returns whether anything was written.  If another job commits in the meantime, this one fails
        and its tables are not read.
        """
        newest = self.newest()
        if newest and newest["source"] == source:
            return False
        version, attempt = (newest["version"] + 1 if newest else 1), uuid.uuid4().hex[:12]
        folders = {}
        for name, table in tables().items():
            folders[name] = f"{name}/version={version}-{attempt}"
            table.write.parquet(f"{self.root}/{folders[name]}")
        draft, files = self._hadoop_path(f"_versions/_draft-{attempt}")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps({"version": version, "source": source, "folders": folders}).encode("utf-8")))
        out.close()
        final, _ = self._hadoop_path(f"_versions/{version:012d}.json")
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"version {version} of {self.root} was written by another job")
        return True
