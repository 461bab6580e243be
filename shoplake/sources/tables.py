"""Stored tables with whole-table replacement.

A table lives at ``<root>/<namespace>/<name>/``. A write puts its rows in a fresh
folder; only after Spark's job commit succeeds is the version published, by a small
record ``log/<version>.json`` (row count, descriptions, inputs) that is renamed into
place. Readers take the newest record, so a failed or killed rewrite leaves the
previous table readable and never exposes a half-written one. A hint names a recent
version, so finding the newest costs the same however many there were.

Records are never changed, so together they are the history of all tables
(``history``). Old versions are kept: removing them is a retention decision for the
operator of the storage, not for a refresh. Tables are addressed by path, so a later
process finds them without a shared metastore. Each write also makes the table
readable as ``<namespace>.<name>`` in SQL.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS

_LOG, _HINT = "log", "latest"

TARGETS = ("dev", "prod")


def resolve_namespace(layer: str | None = None, target: str = "prod", namespace: str | None = None,
                      default_prefix: str = "analytics") -> str:
    """``<layer>_<target>``; an explicit namespace is trimmed and used as is.

    With neither, the target's default namespace ``<default_prefix>_<target>``.
    """
    if namespace is not None and namespace.strip():
        return namespace.strip()
    if target not in TARGETS:
        raise ValueError(f"unknown target {target!r}; expected one of {TARGETS}")
    if layer:
        return f"{layer}_{target}"
    return f"{default_prefix}_{target}"


class HadoopFS:
    """Thin access to the Hadoop file system of a path (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(path).getFileSystem(conf)

    def path(self, p: str):
        return self._Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self._Path(p)))

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(self._Path(p)) if s.isDirectory())

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(self._Path(p)))

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self._Path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def publish_text(self, p: str, text: str) -> None:
        """Write a small file under a temporary name, then rename it into place."""
        tmp = f"{p}.{uuid.uuid4().hex}.tmp"
        out = self.fs.create(self._Path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(self._Path(tmp), self._Path(p)):
            raise OSError(f"could not publish {p}")

    def replace_text(self, p: str, text: str) -> None:
        """Overwrite a small file in place; a reader may find it empty for a moment."""
        out = self.fs.create(self._Path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def mark(self, p: str) -> None:
        """Create an empty file."""
        self.fs.createNewFile(self._Path(p))

    def modification_stamp(self, p: str) -> str:
        """SHA-256 of the name, length and modification time of every file under a path."""
        it = self.fs.listFiles(self._Path(p), True)
        parts = []
        while it.hasNext():
            s = it.next()
            parts.append(f"{s.getPath().toString()}:{s.getLen()}:{s.getModificationTime()}")
        return hashlib.sha256("\n".join(sorted(parts)).encode("utf-8")).hexdigest()


def with_descriptions(df: DataFrame, docs: dict[str, str] | None = None) -> DataFrame:
    """Attach column descriptions as field metadata (stored in the Parquet footer)."""
    docs = {**COLUMN_DESCRIPTIONS, **(docs or {})}
    cols = []
    for c in df.columns:
        if c in docs:
            cols.append(F.col(c).alias(c, metadata={"comment": docs[c]}))
        else:
            cols.append(F.col(c))
    return df.select(cols)


def _record(base: str, version: int) -> str:
    return f"{base}/{_LOG}/{version:010d}.json"


class Warehouse:
    """Path-addressed layer tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, target: str = "prod"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.target = target
        self._fs = HadoopFS(spark, self.root)

    def table_path(self, name: str, namespace: str) -> str:
        return f"{self.root}/{namespace}/{name}"

    def _newest(self, base: str) -> int:
        """Number of the newest published version, 0 if there is none."""
        hint = self._fs.read_text(f"{base}/{_HINT}") if self._fs.exists(f"{base}/{_HINT}") else ""
        if hint.isdigit():
            version = int(hint)
        else:
            version = max((int(n.split(".")[0]) for n in self._fs.list_names(f"{base}/{_LOG}") if n.endswith(".json")), default=0)
        while self._fs.exists(_record(base, version + 1)):
            version += 1
        return version

    def current(self, name: str, namespace: str) -> dict | None:
        """Record of the newest published version, or None if there is none."""
        base = self.table_path(name, namespace)
        version = self._newest(base)
        if not version:
            return None
        info = json.loads(self._fs.read_text(_record(base, version)))
        info["path"] = f"{base}/{info['folder']}"
        return info

    def path_exists(self, path: str) -> bool:
        return self._fs.exists(path)

    def exists(self, name: str, namespace: str) -> bool:
        return self.current(name, namespace) is not None

    def read(self, name: str, namespace: str) -> DataFrame:
        info = self.current(name, namespace)
        if info is None:
            raise FileNotFoundError(f"no stored table {namespace}.{name}")
        return self.spark.read.parquet(info["path"])

    def write(self, df: DataFrame, name: str, namespace: str, description: str | None = None,
              column_docs: dict[str, str] | None = None, inputs: dict | None = None,
              max_records_per_file: int = 5_000_000, checks=None, run: int | None = None) -> dict:
        """Replace a table in full; returns its commit record.

        The previous version stays readable until the new one is committed, and
        remains readable if the query producing ``df`` fails. ``checks``, when
        given, is evaluated on the written rows before the commit and its result
        rows are kept in the version's record. ``inputs`` maps what the table was built
        from to its state then, and ``run`` numbers the refresh that writes it.
        """
        base = self.table_path(name, namespace)
        folder = f"rows-{uuid.uuid4().hex}"
        path = f"{base}/{folder}"
        (with_descriptions(df, column_docs).write
         .option("maxRecordsPerFile", max_records_per_file)
         .mode("errorifexists").parquet(path))
        # a count over Parquet footers only; observing the write instead would leave the
        # session unable to serialise closures that capture it (e.g. fitted ML models)
        rows = self.spark.read.parquet(path).count()
        results = checks(self.spark.read.parquet(path)) if checks is not None else []
        version = self._newest(base) + 1
        info = {
            "table": name,
            "namespace": namespace,
            "version": version,
            "run": run,
            "folder": folder,
            "rows": rows,
            "description": description or TABLE_DESCRIPTIONS.get(name, ""),
            "inputs": inputs or {},
            "checks": results,
            "committed_at": time.time(),
        }
        self._fs.publish_text(_record(base, version), json.dumps(info, sort_keys=True))
        self._fs.replace_text(f"{base}/{_HINT}", str(version))
        self.name_table(name, namespace)
        info["path"] = path
        return info

    def history(self, tables: list[tuple[str, str]]) -> DataFrame:
        """Every published version of the given (name, namespace) pairs: one row for each record."""
        logs = [f"{self.table_path(*t)}/{_LOG}" for t in tables]
        fields = "namespace string, table string, version bigint, run bigint, rows bigint, inputs map<string, string>, committed_at double"
        found = [log for log in logs if self._fs.exists(log)]
        return self.spark.read.schema(fields).json(found) if found else self.spark.createDataFrame([], fields)

    def name_table(self, name: str, namespace: str) -> None:
        """Point the view ``<namespace>.<name>`` of the session's catalog at the current version."""
        info = self.current(name, namespace)
        if info is None:
            raise FileNotFoundError(f"no stored table {namespace}.{name}")
        text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        quoted = lambda value: "`" + value.replace("`", "``") + "`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION {text(f'{self.root}/{namespace}')}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {quoted(namespace)}.{quoted(name)} COMMENT {text(info['description'])} "
                       f"AS SELECT * FROM parquet.{quoted(info['path'])}")

    def fingerprint(self, path: str) -> str:
        """A stamp of the files under a path; changes when any file changes."""
        return self._fs.modification_stamp(path)


def write_table(spark: SparkSession, df: DataFrame, name: str, root: str, layer: str | None = None,
                target: str = "prod", namespace: str | None = None, description: str | None = None,
                column_docs: dict[str, str] | None = None) -> DataFrame:
    """Replace ``name`` in namespace ``<layer>_<target>`` (or an explicit one); return it read back."""
    ns = resolve_namespace(layer, target, namespace)
    wh = Warehouse(spark, root, target)
    wh.write(df, name, ns, description=description, column_docs=column_docs)
    return wh.read(name, ns)
