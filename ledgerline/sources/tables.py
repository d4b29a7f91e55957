"""Reading the bank tables with their declared schemas.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of files).  The
declared schema is enforced: the file's own column types are compared with the
declaration before any data is read, so a mismatch is an error rather than a
silent cast.  Only the footer metadata is touched by the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.schemas import TABLES

#: Footers read at the same time.
FOOTER_READERS = 32


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column types."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name}: stored {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def _different_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """One file for every different set of stored columns among all Parquet files under ``paths``.

    The files' footers are read side by side by Parquet's own reader, through whatever
    storage Spark reads; no data is read.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = jvm.java.util.ArrayList()
    for path in paths:
        root = jvm.org.apache.hadoop.fs.Path(path)
        listed = root.getFileSystem(conf).listFiles(root, True)
        while listed.hasNext():
            status = listed.next()
            inner = status.getPath().toString()[len(root.toString()):]
            if status.getLen() and not any(part.startswith((".", "_")) for part in inner.split("/")):
                files.add(status)
    conf = jvm.org.apache.hadoop.conf.Configuration(conf)
    conf.setInt("parquet.metadata.read.parallelism", FOOTER_READERS)
    footers = jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(conf, files, True)
    found = {}
    for footer in footers:
        found.setdefault(footer.getParquetMetadata().getFileMetaData().getSchema().hashCode(), footer.getFile().toString())
    return list(found.values())


def check_files(spark: SparkSession, paths: list[str], name: str) -> None:
    """Compare every single file of ``paths`` with the declaration of table ``name``.

    A column that only one part file lacks, or stores in a narrower type, is an error:
    a merged schema would hide both.
    """
    for file in _different_files(spark, paths):
        check_schema(spark.read.parquet(file).schema, TABLES[name], f"{name}, file {file}")


_CHECKED: set[tuple] = set()


def check_stored_schema(spark: SparkSession, path: str, name: str) -> None:
    """Compare the schema of every file of ``path`` with the declaration of table ``name``.

    A passed check is remembered for the path's current modification time and
    length, so repeated reads within a run cost one file-status call.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    status = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)
    key = (path, name, status.getModificationTime(), status.getLen())
    if key not in _CHECKED:
        check_files(spark, [path], name)
        _CHECKED.add(key)


def read_table(spark: SparkSession, base: str, name: str,
               columns: list[str] | None = None, strict: bool = True) -> DataFrame:
    """Scan a table, optionally projecting ``columns``.

    With ``strict`` the stored schema must match the declaration in
    :data:`ledgerline.schemas.TABLES`; the result then carries exactly the
    declared types.  Projection and later filters reach the Parquet scan.
    """
    path = table_path(base, name)
    declared = TABLES.get(name)
    if declared is None:
        df = spark.read.parquet(path)
    else:
        if strict:
            check_stored_schema(spark, path, name)
        df = spark.read.schema(declared).parquet(path)
    if columns:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).card_txn``."""

    def __init__(self, spark: SparkSession, base: str, strict: bool = True):
        self.spark = spark
        self.base = base
        self.strict = strict
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name, strict=self.strict)
        return self._cache[name]
