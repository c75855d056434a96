"""Where jobs write their tables, and how a run is published.

Parquet has no transactions, so a job never overwrites what readers use:
each run writes every table into its own new folder
``<root>/<job>/<run_id>/<table>`` and, only after every write succeeded,
drops a ``_PUBLISHED`` marker into the run folder.  Readers take the newest
run that carries the marker, so a failed run leaves the previous outputs
readable and unchanged.  One writer per job root is assumed.

The root is an argument; when none is given it is the folder ``tillwise`` in
``spark.checkpoint.dir``, which a cluster points at storage every executor can
reach.  It is the same in every session, so a later session finds what an
earlier one published.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

PUBLISHED_MARKER = "_PUBLISHED"
#: When a table is spread over so many runs, the next one gathers what they added.
MOST_PARTS = 30


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of this session, set up if it is unset.

    Without ``spark.checkpoint.dir`` a local session uses a folder in its
    warehouse; on a cluster that could be a disk of one machine, so it is an error.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.split("[")[0] == "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back from new Parquet files in the shared folder.

    Like a checkpoint, but columns are compressed, and later steps read only those that they need.
    """
    folder = f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def default_root(spark: SparkSession) -> str:
    """Where jobs write without a root of their own, the same folder in every session."""
    session_folder = shared_root(spark)  # Spark adds a folder of its own for each session
    shared = spark.conf.get("spark.checkpoint.dir", None) or session_folder.rpartition("/")[0]
    return shared.rstrip("/") + "/tillwise"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def file_version(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """The full path with the length and modification time of a file, both 0 for a folder."""
    fs, jpath = _fs(spark, path)
    status = fs.getFileStatus(jpath)
    of_file = (status.getLen(), status.getModificationTime()) if status.isFile() else (0, 0)
    return (status.getPath().toString(), *of_file)


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes in all files of a folder."""
    fs, jpath = _fs(spark, path)
    return fs.getContentSummary(jpath).getLength()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass
class Run:
    """One job run: a fresh folder per table, published all at once."""

    spark: SparkSession
    job_root: str
    run_id: str = field(default_factory=new_run_id)
    written: dict[str, str] = field(default_factory=dict)
    extended: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def start(cls, spark: SparkSession, root: str | None, job: str) -> "Run":
        base = (root or default_root(spark)).rstrip("/")
        return cls(spark, f"{base}/{job}")

    @property
    def folder(self) -> str:
        return f"{self.job_root}/{self.run_id}"

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, df: DataFrame, table: str, fmt: str = "parquet",
              partition_by: list[str] | None = None, **options) -> DataFrame:
        """Write ``df`` as ``table`` of this run and return it read back from storage."""
        writer = df.write.mode("errorifexists").format(fmt).options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(table))
        self.written[table] = self.path(table)
        reader = self.spark.read.format(fmt).options(**options)
        if fmt != "parquet":
            reader = reader.schema(df.schema)
        return reader.load(self.path(table))

    def append(self, added: DataFrame, stored: DataFrame, table: str) -> DataFrame:
        """Extend the stored ``table`` by ``added`` without writing the stored rows again.

        The run holds only the new rows, and its marker names the files of the
        others.  ``stored`` has to come from Parquet files.  Once many runs have extended a table, what
        they added is written again into few files; the largest part stays as it is.
        """
        parts: dict[str, list[str]] = {}
        for file in stored.inputFiles():
            parts.setdefault(file.rpartition("/")[0], []).append(file)
        if len(parts) > MOST_PARTS:
            largest = parts.pop(max(parts, key=lambda folder: folder_size(self.spark, folder)))
            small = self.spark.read.parquet(*sorted(sum(parts.values(), [])))
            gathered = self.write(small.select(*added.columns), f"{table}_gathered")
            parts = {"": [*largest, *gathered.inputFiles()]}
        self.extended[table] = sorted(sum(parts.values(), []))
        self.write(added, table)
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return _read_parts(self.spark, self.path(table), self.extended.get(table))

    def publish(self) -> None:
        """Make the run visible to readers."""
        fs, marker = _fs(self.spark, f"{self.folder}/{PUBLISHED_MARKER}")
        out = fs.create(marker, True)
        out.write(json.dumps(self.extended).encode())
        out.close()


def _read_parts(spark: SparkSession, own: str, others: list[str] | None) -> DataFrame:
    rows = spark.read.parquet(own)
    return spark.read.parquet(*others).select(*rows.columns).unionByName(rows) if others else rows


def read_published(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of a published run, with the files that the run extended."""
    fs, marker = _fs(spark, f"{folder}/{PUBLISHED_MARKER}")
    stream = fs.open(marker)
    extended = json.loads(bytes(stream.readAllBytes()))
    stream.close()
    return _read_parts(spark, f"{folder}/{table}", extended.get(table))


def latest_published(spark: SparkSession, job_root: str) -> str | None:
    """Folder of the newest published run under ``job_root``, if any."""
    for run_id in reversed(list_dirs(spark, job_root)):
        if path_exists(spark, f"{job_root.rstrip('/')}/{run_id}/{PUBLISHED_MARKER}"):
            return f"{job_root.rstrip('/')}/{run_id}"
    return None
