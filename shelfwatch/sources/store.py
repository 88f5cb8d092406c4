"""Path-based Parquet tables for the warehouse layers.

Plain Parquet has no MERGE and a job cannot overwrite the files it reads.
Whole-table replacements (staging, dimensions) therefore write a new version
folder, ``<root>/<table>/v<NNNNNN>``, and readers take the newest version whose
write committed (Spark leaves ``_SUCCESS`` after the commit). A crash mid-write
leaves the previous version current, so a rerun is safe. The fact table is one
folder partitioned by ``date_id``: appends add files, and an idempotent load
overwrites only the partitions it writes (dynamic partition overwrite).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableStore:
    """Tables of one warehouse under a root folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.aligned: dict[str, list] = {}  # partitioned tables known to follow a model

    # -- file-system helpers -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        p, fs = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p)]

    def has_files(self, name: str) -> bool:
        """Whether a partitioned table was ever written."""
        return self._exists(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def listing(self, path: str) -> tuple:
        """Path, size and modification time of each file at or anywhere below ``path``: it changes when files do."""
        p, fs = self._fs_path(path)
        files, found = fs.listFiles(p, True), []
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        return tuple(sorted(found))

    # -- versioned whole tables ----------------------------------------------
    def _versions(self, name: str) -> list[int]:
        out = []
        for child in self._children(self.path(name)):
            if child.startswith("v") and child[1:].isdigit():
                out.append(int(child[1:]))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        """Folder of the newest committed version, or None when the table does not exist."""
        for v in reversed(self._versions(name)):
            folder = f"{self.path(name)}/v{v:06d}"
            if self._exists(f"{folder}/_SUCCESS"):
                return folder
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None or self._exists(f"{self.path(name)}/_SUCCESS")

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's current contents (the newest committed version, or the partitioned folder)."""
        folder = self.current_path(name) or self.path(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(folder)

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Create or fully replace a table with ``df``; returns the table read back."""
        versions = self._versions(name)
        nxt = (versions[-1] + 1) if versions else 1
        folder = f"{self.path(name)}/v{nxt:06d}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
        return self.spark.read.parquet(folder)

    def upsert(self, name: str, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Type-1 merge: keys in ``updates`` are overwritten, new keys inserted, absent keys kept.

        The stored rows take the columns of ``updates`` first (see ``sync_columns``), so a changed model loads.
        """
        keys = list(keys)
        if self.current_path(name) is None:
            return self.replace(name, updates)
        current = sync_columns(self.read(name), updates.schema)
        incoming = updates.select(*keys).distinct()
        kept = current.join(incoming, on=_null_safe(current, incoming, keys), how="left_anti")
        return self.replace(name, kept.unionByName(updates))

    # -- partitioned append-only tables --------------------------------------
    def append(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Append rows with no key check."""
        df.write.mode("append").partitionBy(*partition_by).parquet(self.path(name))

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Replace exactly the partitions present in ``df``; other partitions stay as they are."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))

    def replace_partition(self, name: str, column: str, value, df: DataFrame) -> None:
        """Make ``df``, which lacks ``column``, all that one partition holds, also when it has no rows."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{self.path(name)}/{column}={value}"))

    def empty_partition(self, name: str, column: str, value, schema: T.StructType) -> None:
        """Leave one partition without rows, if the table has it."""
        if self._exists(f"{self.path(name)}/{column}={value}"):
            rest = T.StructType([f for f in schema.fields if f.name != column])
            self.replace_partition(name, column, value, self.spark.createDataFrame([], rest))

    def read_partitioned(self, name: str, schema: T.StructType) -> DataFrame:
        """A partitioned table, or an empty frame of ``schema`` when nothing was written yet."""
        if not self._exists(self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def sync_columns(target: DataFrame, incoming_schema: T.StructType) -> DataFrame:
    """Align a stored table with an incoming model's columns before a load.

    Columns the model adds appear as typed NULLs, columns it dropped are
    removed, and columns whose type changed are cast to the new type.
    """
    present = {f.name: f.dataType for f in target.schema.fields}
    cols = []
    for f in incoming_schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] != f.dataType:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return target.select(*cols)


def sync_stored_table(store: TableStore, name: str, incoming_schema: T.StructType) -> DataFrame:
    """Align a stored table's columns with an incoming model and store the result as a new version."""
    return store.replace(name, sync_columns(store.read(name), incoming_schema))


# Type changes that the Parquet reader makes by itself.
_WIDENED = {("int", "bigint"), ("float", "double"), ("int", "double")}


def sync_partitioned(store: TableStore, name: str, model: T.StructType, partition_by: Sequence[str]) -> bool:
    """Align a partitioned table with ``model`` before a load; returns whether its stored rows were written again.

    The table's model is kept beside it. Columns that the new model adds, drops
    or widens need no work: stored dates read by the new model as they are, with
    NULL in new columns. Only another change of type writes stored rows again.
    """
    columns = [(f.name, f.dataType.simpleString()) for f in model.fields]
    if store.aligned.get(name) == columns:
        return False
    record, before = f"{name}_model", columns
    if store.current_path(record) is not None:
        before = [tuple(r) for r in store.read(record).orderBy("place").select("name", "type").collect()]
    known = dict(before)
    rewrite = store.has_files(name) and any(
        known.get(c, t) != t and (known[c], t) not in _WIDENED for c, t in columns)
    if rewrite:
        stored = store.read_partitioned(name, T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in before)))
        store.overwrite_partitions(name, sync_columns(stored, model), partition_by)
    if before != columns or store.current_path(record) is None:
        rows = [(i, c, t) for i, (c, t) in enumerate(columns)]
        store.replace(record, store.spark.createDataFrame(rows, "place int, name string, type string").coalesce(1))
    store.aligned[name] = columns
    return rewrite
