"""Typed CSV loading: declared schema, per-file date format, 0/1 flags, fail on malformed rows.

Files are headed and comma-separated; fields are quoted where they hold
commas, quotes or line breaks and a doubled quote escapes a quote. An empty
field is NULL. The reader checks the header against the declared column names
and stops at the first malformed row instead of nulling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, ByteType, StructField, StructType

from quarry.sources.schemas import TableSpec


def _read_schema(table: TableSpec, columns: list[str] | None = None) -> StructType:
    wanted = columns or table.names
    types = dict(table.columns)
    fields = []
    for name in wanted:
        dtype = types[name]
        fields.append(StructField(name, ByteType() if isinstance(dtype, BooleanType) else dtype, True))
    return StructType(fields)


def read_csv_table(spark: SparkSession, path: str, table: TableSpec, *, date_format: str = "yyyy-MM-dd",
                   columns: list[str] | None = None, multiline: bool = True) -> DataFrame:
    """Read one table's CSV file(s) with its declared schema.

    Booleans arrive as 0/1 and are read through ``tinyint``; any other flag
    value aborts the read. ``columns`` names the columns the file carries when
    it lacks some declared ones (in file order); the caller supplies defaults.
    ``multiline`` keeps quoted line breaks inside one field; each file is then
    read whole by one task, so producers should write many moderate files.
    """
    schema = _read_schema(table, columns)
    df = (spark.read.format("csv")
          .option("header", True)
          .option("enforceSchema", False)
          .option("mode", "FAILFAST")
          .option("multiLine", multiline)
          .option("quote", '"')
          .option("escape", '"')
          .option("dateFormat", date_format)
          .option("encoding", "UTF-8")
          .schema(schema)
          .load(path))
    types = dict(table.columns)
    cols = []
    for f in schema.fields:
        if isinstance(types[f.name], BooleanType):
            c = F.col(f.name)
            flag = F.when(c.isNull(), F.lit(None).cast("boolean")).when(c.isin(0, 1), c.cast("boolean")).otherwise(
                F.raise_error(F.concat(F.lit(f"{table.name}.{f.name}: flag is not 0 or 1: "), c.cast("string"))))
            cols.append(flag.cast("boolean").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
