"""Delimited text readers.

Three ways in, as exports arrive:

* ``csv_infer``     - header line, comma, column types inferred from the data;
* ``csv_delimited`` - the same with another separator (the bank export uses ``;``);
* ``csv_typed``     - a declared schema bound by position; the header line is skipped, and a
  field that does not parse becomes null while the rest of its row is kept.

Inference costs one extra pass over the input. When the target types are known,
``read_typed_csv`` infers (as the exports require) and then casts every column to its declared
type, so a column inferred narrower (``int`` for a ``bigint``) comes out as declared. Text is never
taken for a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

# Options that read back what a standard writer produces: RFC 4180 quoting (a quote inside a
# quoted field is doubled), fields kept with their surrounding spaces.
_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_infer(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headed, comma-separated file or folder with inferred column types."""
    return csv_delimited(spark, path, sep=",", multi_line=multi_line)


def csv_delimited(
    spark: SparkSession, path: str, sep: str = ";", multi_line: bool = False
) -> DataFrame:
    """Read a headed file with separator ``sep`` and inferred column types.

    ``multi_line`` lets quoted fields hold line breaks; such files are read one task per file,
    so a large export should arrive as many files.
    """
    return spark.read.csv(
        path,
        sep=sep,
        header=True,
        inferSchema=True,
        multiLine=multi_line,
        mode="PERMISSIVE",
        **_TEXT_OPTIONS,
    )


def csv_typed(
    spark: SparkSession, path: str, schema: StructType, header: bool = True, sep: str = ","
) -> DataFrame:
    """Read text with a declared ``schema`` bound by column position.

    With ``header`` the first line is skipped whatever names it holds. Fields that do not parse
    as their declared type become null; the row is kept.
    """
    return spark.read.csv(
        path,
        schema=schema,
        sep=sep,
        header=header,
        enforceSchema=True,
        mode="PERMISSIVE",
        **_TEXT_OPTIONS,
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, each cast to its declared type."""
    cols: list[Column] = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema]
    return df.select(*cols)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read a headed export with inferred types, then cast each column to ``schema``.

    Text is read as text, also where all values look like numbers: ``007`` stays as it is. Timestamps
    too are read as declared, not as inferred: an inferred one is an instant in the session's time zone,
    where some wall-clock times don't exist.
    """
    inferred = csv_delimited(spark, path, sep=sep, multi_line=multi_line).schema
    declared = {f.name: f.dataType for f in schema}
    types = StructType()
    for f in inferred:
        wanted = declared.get(f.name, f.dataType)
        as_declared = isinstance(wanted, StringType) or isinstance(f.dataType, TimestampType)
        types.add(f.name, wanted if as_declared else f.dataType)
    df = spark.read.csv(
        path, schema=types, sep=sep, header=True, multiLine=multi_line, mode="PERMISSIVE", **_TEXT_OPTIONS
    )
    return conform(df, schema)
