"""Lasting tables that are published together.

A store is a folder that outlives the jobs writing to it.  Each release writes its
new rows into folders of their own and then adds one small version record, which
names the folders of every table.  Readers follow the latest record, so they see
all tables of a release or none: a run that fails or stops anywhere before that
last step leaves every table as it was.  Of two runs that publish at once, one
fails instead of undoing the other.

A table may consist of parts, say one for each day, so that a release can replace
some of them and keep the rest.  Folders that no record names any more are not
removed; clear them by age.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "_part"
WHOLE = ""


class ConcurrentRelease(RuntimeError):
    """Another run has published since this one began."""


@dataclass
class Version:
    """What one record says: for each table its schema and the folder of each part, and notes of the run."""

    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class TableStore:
    """The tables under one folder of the cluster's shared storage."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.location}/{name}")

    def names_in(self, folder: str) -> list[str]:
        """Names of what lies in a folder of the store; none if it does not exist."""
        path = self._path(folder)
        files = path.getFileSystem(self._conf)
        return sorted(entry.getPath().getName() for entry in files.listStatus(path)) if files.exists(path) else []

    def latest(self) -> Version:
        """The current version; a new store has number 0 and no tables."""
        records = [name for name in self.names_in("_versions") if name.endswith(".json")]
        if not records:
            return Version()
        text = self.spark.read.text(f"{self.location}/_versions/{records[-1]}", wholetext=True).first()[0]
        return Version(**json.loads(text))

    def exists(self, name: str) -> bool:
        return name in self.latest().tables

    def read(self, name: str) -> DataFrame:
        """The table as last published; it stays the same while later releases are published."""
        return self._read(self.latest(), name)

    def _read(self, version: Version, name: str, parts: set[str] | None = None) -> DataFrame:
        if name not in version.tables:
            raise LookupError(f"no table {name!r} has been published in {self.location}")
        table = version.tables[name]
        schema = StructType.fromJson(table["schema"])
        folders = [f"{self.location}/{folder}" for part, folder in table["parts"].items() if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def begin(self) -> Release:
        return Release(self)

    def _add_record(self, version: Version) -> None:
        name = f"_versions/{version.number:010d}.json"
        draft = self._path(f"_versions/{uuid.uuid4().hex}.draft")
        out = draft.getFileSystem(self._conf).create(draft, False)
        out.write(bytearray(json.dumps(vars(version)).encode()))
        out.close()
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context = self._hadoop.FileContext.getFileContext(draft.getFileSystem(self._conf).getUri(), self._conf)
        try:
            context.rename(draft, self._path(name), options)  # fails if that record exists
        except Exception as error:
            if name.split("/")[1] in self.names_in("_versions"):
                raise ConcurrentRelease(f"version {version.number} of {self.location} was published meanwhile") from error
            raise


class Release:
    """New rows for some tables of a store, seen by this run only until they are published together."""

    def __init__(self, store: TableStore):
        self.store = store
        self.version = store.latest()
        self.folder = f"release-{self.version.number + 1:010d}-{uuid.uuid4().hex[:12]}"

    @property
    def notes(self) -> dict:
        """Small facts that are published with the tables, such as how far a stream has come."""
        return self.version.notes

    def exists(self, name: str) -> bool:
        return name in self.version.tables

    def read(self, name: str, parts: set[str] | None = None) -> DataFrame:
        """The table as this release leaves it; or only the given parts."""
        return self.store._read(self.version, name, parts)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table, rows and columns; returns the new table."""
        folder = self._new_folder(name)
        df.write.parquet(f"{self.store.location}/{folder}")
        self.version.tables[name] = {"schema": df.schema.jsonValue(), "parts": {WHOLE: folder}}
        return self.read(name)

    def write_rows(self, name: str, df: DataFrame) -> bool:
        """Replace a table unless ``df`` has no rows; then an existing table stays, and False is returned."""
        before = self.version.tables.get(name)
        if not self.write(name, df).isEmpty():
            return True
        if before is not None:
            self.version.tables[name] = before
        return False

    def write_parts(self, name: str, df: DataFrame, part, replaced: set[str] | None = None) -> None:
        """Replace parts of a table, each holding the rows with one value of ``part`` as text.

        ``replaced`` names the parts that ``df`` stands for: those without rows in
        it become empty, and all others stay.  By default all parts are replaced.
        A null value makes a part named "null".
        """
        folder = self._new_folder(name)
        keyed = df.withColumn(PART, F.coalesce(F.expr(part).cast("string"), F.lit("null")))
        keyed.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self.store.location}/{folder}")
        found = {
            entry.removeprefix(f"{PART}="): f"{folder}/{entry}" for entry in self.store.names_in(folder) if entry.startswith(f"{PART}=")
        }
        before = self.version.tables.get(name, {"parts": {}})["parts"]
        kept = {} if replaced is None else {key: value for key, value in before.items() if key not in replaced}
        self.version.tables[name] = {"schema": df.schema.jsonValue(), "parts": kept | found}

    def _new_folder(self, name: str) -> str:
        return f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"

    def publish(self) -> int:
        """Make all of this release visible at once; returns the number of the new version."""
        self.version.number += 1
        self.store._add_record(self.version)
        return self.version.number
