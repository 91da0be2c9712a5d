"""Raw CSV exports: every column read as text, the header checked against the declaration.

Exports may also land as headed CSV files (quoted fields, doubled quotes as
escapes).  They are read with an all-string schema so that nothing is lost
before validation; typing happens in the cleaning rules with lenient casts
that keep the raw text for the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources.raw import SOURCE_SCHEMAS, TEXT, UNREADABLE, SourceSchemaError, data_columns


def text_schema(name: str) -> T.StructType:
    """The declared columns of a source, all as nullable strings."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in SOURCE_SCHEMAS[name].fields])


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV export as text; a header that differs from the declaration fails.

    Values come as they are, with line breaks and outer spaces; an empty field is
    NULL, two quotes are the empty text, and short rows are padded with NULLs.  The first
    file's header is compared at once, those of the others when they are read.
    Values may hold line breaks, so a file is read by one task: exports are split by
    being written as many files.
    """
    schema = text_schema(name)
    first = spark.read.option("header", False).csv(path).limit(1).collect()
    header = [c for c in first[0]] if first else []
    if header != schema.fieldNames():
        raise SourceSchemaError(f"{name}: header {header} does not match declared {schema.fieldNames()}")
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("lineSep", "\n")
        # What stands for an empty field until it becomes NULL; it must differ from the empty text.
        .option("nullValue", "\x00")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def lenient_cast(c: Column | str, to: T.DataType) -> Column:
    """Cast text to ``to``, NULL when it does not parse.

    Integers go through DECIMAL(38, 10) so that "8.0" is 8, "8.7" is rejected
    (a fraction is not an integer) and ids above 2^53 keep every digit.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.trim(col)
    if isinstance(to, (T.IntegerType, T.LongType)):
        dec = text.try_cast(T.DecimalType(38, 10))
        whole = dec == F.floor(dec)
        return F.when(whole, dec.try_cast(to))
    return text.try_cast(to)


def typed(df: DataFrame, name: str) -> DataFrame:
    """Add typed copies of the declared columns next to the raw text (``_raw_<col>``)."""
    out = df
    for f in SOURCE_SCHEMAS[name].fields:
        out = out.withColumnRenamed(f.name, f"_raw_{f.name}")
    return out.select(
        "*",
        *[
            (F.col(f"_raw_{f.name}") if isinstance(f.dataType, T.StringType) else lenient_cast(f"_raw_{f.name}", f.dataType)).alias(f.name)
            for f in SOURCE_SCHEMAS[name].fields
        ],
    )


def parsed(text: DataFrame, name: str) -> DataFrame:
    """The declared columns with their types, ready for cleaning, beside the text that they come from.

    ``_unreadable`` names the columns whose text isn't blank but can't be held by their type.
    """
    columns = data_columns(name)
    unreadable = [F.when(F.col(c).isNull() & (F.trim(f"_raw_{c}") != ""), F.lit(c)) for c in columns if SOURCE_SCHEMAS[name][c].dataType != T.StringType()]
    return typed(text, name).select(
        *SOURCE_SCHEMAS[name].fieldNames(),
        F.to_json(F.struct(*[F.col(f"_raw_{c}").alias(c) for c in columns])).alias(TEXT),
        F.array_compact(F.array(*unreadable)).alias(UNREADABLE),
    )
