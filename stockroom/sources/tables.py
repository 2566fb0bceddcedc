"""Reading, writing and registering bookshop tables.

Tables are Parquet directories or files named ``<table>.parquet`` inside a
data folder.  They are always read with their declared schema (never
inferred), so a file whose physical types are narrower (``int`` ids) is
widened on read and a missing optional column reads as NULL.

Writes never replace their own input: every derived table goes to a new
folder below the job's work folder, and a folder counts as complete only once
Spark's committer has written its ``_SUCCESS`` marker.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stockroom.sources.schema import SPECS, spec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(spec(name).schema).parquet(table_path(data_dir, name))


class Tables(Mapping):
    """Lazy mapping from table name to DataFrame over one data folder.

    Each access reads the files again, so a view built from it sees the data
    as it is when the view is defined.  Entries can be overridden with
    ``with_table`` (for example the stock after a batch of moves).
    """

    def __init__(self, spark: SparkSession, data_dir: str,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._overrides = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in SPECS:
            raise KeyError(name)
        return read_table(self.spark, self.data_dir, name)

    def __iter__(self):
        return iter(SPECS)

    def __len__(self) -> int:
        return len(SPECS)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        return Tables(self.spark, self.data_dir, {**self._overrides, name: df})


# ---------------------------------------------------------------------------
# Work folders and files
# ---------------------------------------------------------------------------

def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True once a Spark write to ``path`` has committed (``_SUCCESS`` exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def work_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """The shared folder that jobs write their tables and state under.

    An explicit folder wins, then the cluster's ``spark.checkpoint.dir``, then a folder in the
    session's warehouse.  There is deliberately no fallback to a machine-local folder.
    """
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str, explicit: str | None = None) -> str:
    """A fresh folder for one run of a job."""
    return f"{work_dir(spark, explicit)}/stockroom/{kind}/run-{uuid.uuid4().hex[:12]}"


def input_fingerprint(spark: SparkSession, paths: Iterable[str], *params) -> str:
    """A digest of input files (name, size, modification time) and parameters.

    Jobs that must give the same result when rerun after a stop use it to name
    their output folder, so a rerun finds and reuses a completed result.
    """
    h = hashlib.sha256()
    for path in paths:
        fs, p = _hadoop_path(spark, path)
        if not fs.exists(p):
            h.update(f"missing:{path}".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    for prm in params:
        h.update(repr(prm).encode())
    return h.hexdigest()[:16]


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def register_view(df: DataFrame, name: str, labels: Mapping[str, str] | None = None) -> DataFrame:
    """Register ``df`` as a temporary view, optionally with display labels.

    ``labels`` maps column names to the view's column headers (which may hold
    spaces, parentheses and Swedish letters).
    """
    view = df
    if labels:
        view = df.select([df[c].alias(labels.get(c, c)) for c in df.columns])
    view.createOrReplaceTempView(name)
    return view
