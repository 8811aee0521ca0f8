"""Typed scans of the ledger tables.

A scan reads a table in any Spark format, checks it against the declared
schema and returns exactly the declared columns (or a chosen subset) with the
declared types.  Parquet is the default; another connector is used by passing
its ``format`` and ``options`` (for example a Cassandra connector, where one
is installed).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgertrace import schemas

# Atomic types that may be read into a wider declared type.
_WIDENINGS: dict[type, tuple[type, ...]] = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.ShortType, T.ByteType),
    T.ShortType: (T.ByteType,),
    T.DoubleType: (T.FloatType, T.IntegerType, T.ShortType, T.ByteType),
}


class SchemaMismatch(ValueError):
    """A stored column is missing or cannot be widened to its declared type."""


def check_compatible(actual: T.DataType, declared: T.DataType, path: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` reads safely as ``declared``."""
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType):
            raise SchemaMismatch(f"{path}: expected a struct, found {actual.simpleString()}")
        stored = {f.name: f.dataType for f in actual.fields}
        for field in declared.fields:
            if field.name not in stored:
                raise SchemaMismatch(f"{path}.{field.name}: declared field is missing")
            check_compatible(stored[field.name], field.dataType, f"{path}.{field.name}")
        return
    if isinstance(declared, T.ArrayType):
        if not isinstance(actual, T.ArrayType):
            raise SchemaMismatch(f"{path}: expected an array, found {actual.simpleString()}")
        check_compatible(actual.elementType, declared.elementType, f"{path}[]")
        return
    if type(actual) is type(declared):
        return
    if isinstance(actual, _WIDENINGS.get(type(declared), ())):
        return
    raise SchemaMismatch(
        f"{path}: stored {actual.simpleString()} cannot be read as {declared.simpleString()}"
    )


def conform(df: DataFrame, schema: T.StructType, columns: Iterable[str] | None = None) -> DataFrame:
    """Return ``df`` as the declared ``schema``, restricted to ``columns`` if given.

    Names match exactly.  A declared column that is absent, or whose type
    cannot be widened to the declared one, raises :class:`SchemaMismatch`;
    nothing is ever filled with NULLs.
    """
    wanted = list(columns) if columns is not None else schema.fieldNames()
    declared = {f.name: f for f in schema.fields}
    unknown = [c for c in wanted if c not in declared]
    if unknown:
        raise SchemaMismatch(f"columns not declared for this table: {unknown}")
    target = T.StructType([declared[c] for c in wanted])
    check_compatible(df.schema, target, "table")
    narrowed = df.select(*wanted)
    if all(_same_type(narrowed.schema[f.name].dataType, f.dataType) for f in target.fields):
        return narrowed
    return narrowed.to(target)


def _same_type(actual: T.DataType, declared: T.DataType) -> bool:
    """Equal types with struct fields in the same order, ignoring nullability.

    When every column already has its declared type the scan is returned
    as it is, so nested arrays are never rebuilt row by row.
    """
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType):
            return False
        stored = {f.name: f.dataType for f in actual.fields}
        return len(stored) == len(declared.fields) and all(
            f.name in stored and _same_type(stored[f.name], f.dataType) for f in declared.fields
        ) and [f.name for f in actual.fields] == declared.fieldNames()
    if isinstance(declared, T.ArrayType):
        return isinstance(actual, T.ArrayType) and _same_type(actual.elementType, declared.elementType)
    return type(actual) is type(declared)


def table_path(root: str, name: str, format: str = "parquet") -> str:
    """Location of a stored table: ``<root>/<name>.<format>``."""
    return f"{root.rstrip('/')}/{name}.{format}"


def read_table(
    spark: SparkSession,
    name: str,
    root: str | None = None,
    *,
    path: str | None = None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    columns: Iterable[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Scan one table and conform it to its declared schema.

    ``name`` selects the declared schema (one of the ledger tables or
    watchlists unless ``schema`` is given).  For file formats the table is
    read from ``path``, or from ``<root>/<name>.<format>``; connector formats
    take everything from ``options``, without a root.
    """
    declared = schema or schemas.LEDGER_TABLES.get(name) or schemas.WATCHLIST_TABLES.get(name)
    if declared is None:
        raise KeyError(f"no declared schema for table {name!r}")
    reader = spark.read.format(format).options(**dict(options or {}))
    location = path or (table_path(root, name, format) if root is not None else None)
    df = reader.load(location) if location is not None else reader.load()
    return conform(df, declared, columns)
