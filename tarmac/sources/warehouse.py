"""Appending to warehouse tables under a declared schema.

The declared schema uses the ``name:TYPE`` form of a warehouse load job,
for example ``airport:STRING, lista_Qtd_Atrasos:INTEGER``, where INTEGER is
a 64-bit integer.  Before every append the job compares the rows' column
names and types, and an existing table's, with the declared schema; a
mismatch raises before anything is written.  Spark itself would silently
narrow a DOUBLE into a BIGINT column, so the check is strict: same names,
same order, same types.

Tables are external Parquet tables at a location the caller chooses, so
the data lives on the shared filesystem rather than in a local warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Warehouse type names of a declared schema and their Spark types.
DECLARED_TYPES = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "BIGINT": T.LongType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "BOOL": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
    "BYTES": T.BinaryType(),
}


class SchemaMismatch(ValueError):
    """Rows or an existing table do not match the declared schema."""


def parse_declared_schema(spec: str) -> T.StructType:
    """``'a:STRING, b:INTEGER'`` as a Spark schema."""
    fields = []
    for part in spec.split(","):
        name, _, type_name = part.strip().partition(":")
        key = type_name.strip().upper()
        if not name or key not in DECLARED_TYPES:
            raise ValueError(f"cannot read declared column {part.strip()!r}")
        fields.append(T.StructField(name.strip(), DECLARED_TYPES[key], True))
    return T.StructType(fields)


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    if _shape(actual) != _shape(declared):
        raise SchemaMismatch(f"{what} has columns {_shape(actual)}, declared {_shape(declared)}")


def append_to_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    declared: str | T.StructType,
    location: str | None = None,
) -> None:
    """Create ``table`` if missing, then append ``df``; never overwrites.

    Raises ``SchemaMismatch`` (and writes nothing) when the rows or the
    existing table differ from the declared schema in any name or type.
    """
    schema = parse_declared_schema(declared) if isinstance(declared, str) else declared
    check_schema(df.schema, schema, "input")
    if spark.catalog.tableExists(table):
        check_schema(spark.table(table).schema, schema, f"table {table}")
    else:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet{where}")
    df.write.mode("append").insertInto(table)
