"""Reading the close inputs against their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closekit.schemas import SCHEMAS

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}

# Schemas found in Parquet datasets, with the state of the files they were found in.
_known_schemas: dict[str, tuple[tuple, T.StructType]] = {}
# Datasets of more files than this are looked into at every read.
_MOST_FILES = 64


class SchemaMismatch(ValueError):
    """A source lacks a declared column, or holds it in an unreadable type."""


def _integral_digits(dtype: T.DataType) -> int:
    return {1: 3, 2: 5, 3: 10, 4: 20}[_INTEGRAL_RANK[type(dtype)]]


def readable_as(found: T.DataType, declared: T.DataType) -> bool:
    """True when values of type ``found`` convert to ``declared`` without loss."""
    if found == declared:
        return True
    if type(found) in _INTEGRAL_RANK and type(declared) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(found)] <= _INTEGRAL_RANK[type(declared)]
    if isinstance(declared, T.DecimalType):
        if isinstance(found, T.DecimalType):
            return found.scale <= declared.scale and (found.precision - found.scale) <= (
                declared.precision - declared.scale
            )
        if type(found) in _INTEGRAL_RANK:
            return _integral_digits(found) <= declared.precision - declared.scale
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(found, T.DateType)
    return False


def conform(df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Select the declared columns of ``df`` with their declared types.

    Extra columns are dropped. A missing column, or one whose type cannot be
    read as declared, raises ``SchemaMismatch`` naming table and column.
    Names are matched without regard to case.
    """
    schema = schema or SCHEMAS[name]
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    found = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        src = found.get(field.name.lower())
        if src is None:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if not readable_as(src.dataType, field.dataType):
            raise SchemaMismatch(
                f"{name}: column {field.name} has type {src.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        c = F.col(f"`{src.name}`")
        if src.dataType != field.dataType:
            c = c.cast(field.dataType)
        columns.append(c.alias(field.name))
    return df.select(*columns)


def table_path(location: str, name: str) -> str:
    """Where a table lives under a folder of ``<name>.parquet`` datasets."""
    return os.path.join(location, f"{name}.parquet")


def _file_state(spark: SparkSession, path: str) -> tuple | None:
    """Path, size and modification time of every file of a dataset; None if it has too many files."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while files.hasNext():
        if len(found) == _MOST_FILES:
            return None
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset, whose schema is looked up in its files only when they have changed.

    Reading a schema from the files is a Spark job of its own, which costs a short report
    more than its data. A replaced, added or removed file makes it run again.
    """
    try:
        state = _file_state(spark, path)
    except Py4JJavaError:  # Not there, or a pattern of paths: Spark says so, or reads it.
        state = None
    known = _known_schemas.get(path)
    if state and known and known[0] == state:
        return spark.read.schema(known[1]).parquet(path)
    df = spark.read.parquet(path)
    if state:
        _known_schemas[path] = (state, df.schema)
    return df


def read_stored(spark: SparkSession, source) -> DataFrame:
    """One input as it is stored, with every column it has now."""
    if isinstance(source, DataFrame):
        return source
    if source.startswith("table:"):
        return spark.table(source[len("table:"):])
    return read_parquet(spark, source)


def read_table(spark: SparkSession, source, name: str) -> DataFrame:
    """Read one input and conform it to its declared schema.

    ``source`` is a folder holding ``<name>.parquet``, a path or catalog
    table name for this input (``table:db.name``), or a DataFrame.
    """
    if not isinstance(source, (DataFrame, str)):
        raise TypeError(f"{name}: cannot read a source of type {type(source).__name__}")
    if isinstance(source, str) and not source.startswith("table:") and not source.endswith(".parquet"):
        source = table_path(source, name)
    return conform(read_stored(spark, source), name)


class CloseSources:
    """The close inputs, read lazily against their declared schemas."""

    def __init__(self, spark: SparkSession, locations):
        self.spark = spark
        if isinstance(locations, Mapping):
            self._locations = dict(locations)
        else:
            self._locations = {name: locations for name in SCHEMAS}
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            if name not in self._locations:
                raise KeyError(f"no location given for {name}")
            self._frames[name] = read_table(self.spark, self._locations[name], name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def stored(self, name: str) -> DataFrame:
        """One input with all the columns it is stored with, not only the declared ones."""
        source = self._locations[name]
        if isinstance(source, str) and not source.startswith("table:") and not source.endswith(".parquet"):
            source = table_path(source, name)
        return read_stored(self.spark, source)

    def replace(self, **frames: DataFrame) -> CloseSources:
        """A copy in which some inputs are given DataFrames."""
        locations = dict(self._locations)
        for name, df in frames.items():
            if name not in SCHEMAS:
                raise KeyError(name)
            locations[name] = df
        out = CloseSources(self.spark, locations)
        out._frames = {k: v for k, v in self._frames.items() if k not in frames}
        return out


def load_sources(spark: SparkSession, locations) -> CloseSources:
    """The close inputs from a folder of Parquet datasets or a per-table mapping."""
    return CloseSources(spark, locations)
