"""File-system helpers and versioned tables.

A versioned table is a folder of numbered version folders. ``v=00000001`` holds a whole
table; ``v=00000002-added`` (with a label, if the append has one) holds only the rows
added to the version before it. Each
folder is written by one Spark job, whose committer writes ``_SUCCESS`` when the job
commits; folders without it are ignored, so readers never see part of a write. Every
older version stays readable. One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
ADDED = "-added"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it unless they exist."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote itself earlier in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def metadata_path(spark: SparkSession, path: str) -> str:
    """A listed path as Spark's ``_metadata.file_path`` spells it, with blanks and % encoded."""
    return str(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().toString())


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """(folder to stream, file pattern) of a table kept as one file or as a folder of parts."""
    fs, hpath = _fs(spark, f"{folder}/{name}.parquet")
    if fs.getFileStatus(hpath).isDirectory():
        return f"{folder}/{name}.parquet", "*.parquet"
    return folder, f"{name}.parquet"


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the files directly under ``path`` whose names end in ``suffix``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        str(status.getPath().toString())
        for status in fs.listStatus(hpath)
        if status.isFile() and status.getPath().getName().endswith(suffix)
    )


class VersionedTable:
    """A parquet table kept as numbered versions under one root folder.

    ``start`` is read as version 0: a table that lies elsewhere and is built on, not copied.
    """

    def __init__(self, spark: SparkSession, root: str, schema, start: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.start = start

    def _folders(self) -> dict[int, str]:
        """Names of all version folders by number, committed or not."""
        found = {}
        for name in list_children(self.spark, self.root):
            number = name.removeprefix(VERSION_PREFIX).partition("-")[0]
            if name.startswith(VERSION_PREFIX) and number.isdigit():
                found[int(number)] = name
        return found

    def _committed(self) -> dict[int, str]:
        return {number: name for number, name in sorted(self._folders().items())
                if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS")}

    def versions(self) -> list[int]:
        """Committed version numbers in ascending order."""
        return [0] * (self.start is not None) + list(self._committed())

    def latest(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (default: the newest); no version reads as empty."""
        parts = self._parts(version)
        rows = self._rows(parts)
        if self.start is None or any(ADDED not in name for name in parts.values()):
            return rows
        start = self.start.select(*self.schema.fieldNames())
        return start.unionByName(rows) if parts else start

    def read_since(self, version: int) -> DataFrame:
        """Rows written after a version: those added, or the whole table if it was replaced."""
        return self._rows({n: name for n, name in self._parts().items() if n > version})

    def _parts(self, version: int | None = None) -> dict[int, str]:
        """The newest whole version up to ``version`` and what was added to it since."""
        parts: dict[int, str] = {}
        for number, name in self._committed().items():
            if version is None or number <= version:
                parts = {**(parts if ADDED in name else {}), number: name}
        return parts

    def _rows(self, parts: dict[int, str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.root}/{name}" for name in parts.values()])

    def _write(self, df: DataFrame, suffix: str) -> int:
        # Numbers of jobs that never committed are passed over.
        number = max(self._folders(), default=0) + 1
        df.select(*self.schema.fieldNames()).write.mode("error").parquet(
            f"{self.root}/{VERSION_PREFIX}{number:08d}{suffix}")
        return number

    def write_version(self, df: DataFrame) -> int:
        """Write ``df`` as a whole new version and return its number."""
        return self._write(df, "")

    def append(self, df: DataFrame, label: str = "") -> int:
        """Write the newest version plus the rows of ``df`` as a new version: only they are written.

        A ``label`` names the append: if one of that name has committed, nothing is written.
        """
        suffix = f"{ADDED}-{label}" if label else ADDED
        for number, name in self._committed().items() if label else ():
            if name.endswith(suffix):
                return number
        return self._write(df, suffix if label or self.latest() is not None else "")
