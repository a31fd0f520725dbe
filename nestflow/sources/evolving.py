"""A stored table of nested documents whose schema grows with them.

Each load widens the schema to cover its documents and writes them with it. Rows of earlier loads stay
as they were written, in a folder for each schema the table has had, and are turned into the wider types
when they are read. What the schema is made of, one row per path and kind of value, is stored with each
load, so no load reads earlier documents.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

from nestflow.functions.json import JSON_KEY, bind, is_object
from nestflow.operators.discovery import infer_schema, key_segment, merge_occurrences, path_occurrences
from nestflow.sources.files import json_records
from nestflow.sources.tables import finished_versions, subfolders


def _key(field: StructField) -> str:
    return field.metadata.get(JSON_KEY, field.name)


def _with_keys(dtype: DataType) -> DataType:
    """The type with each field named by its JSON key."""
    if isinstance(dtype, StructType):
        return StructType([StructField(_key(f), _with_keys(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(_with_keys(dtype.elementType))
    return dtype


def widened(value: Column, old: DataType, new: DataType) -> Column:
    """A value of an earlier type of its path as the type that the path has now.

    Fields are matched by JSON key. Objects and arrays become JSON text where the path is now text. An
    earlier type without any values, such as that of a path with nulls only, gives NULL.
    """
    if old == new:
        return value
    if isinstance(new, StructType):
        before = {_key(f): f for f in old.fields} if isinstance(old, StructType) else {}
        fields = [
            widened(value.getField(before[_key(f)].name), before[_key(f)].dataType, f.dataType) if _key(f) in before else F.lit(None).cast(f.dataType)
            for f in new.fields
        ]
        return F.when(value.isNotNull(), F.struct(*[c.alias(f.name) for c, f in zip(fields, new.fields)]))
    if isinstance(new, ArrayType):
        if not isinstance(old, ArrayType):
            return F.lit(None).cast(new)
        return F.transform(value, lambda element: widened(element, old.elementType, new.elementType))
    if isinstance(new, StringType) and isinstance(old, (StructType, ArrayType, MapType)):
        return F.to_json(value.cast(_with_keys(old)))
    return F.lit(None).cast(new) if isinstance(new, MapType) else value.cast(new)


def _shapes(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    loads = [v for v in finished_versions(spark, f"{target}/shapes") if before is None or v < before]
    return spark.read.parquet(f"{target}/shapes/v={max(loads)}") if loads else None


def append_documents(documents: DataFrame, target: str, load: int, text_col: str = "body") -> None:
    """Append the object records of well-formed documents, widening the table's schema where they need it.

    Loads are numbered upwards. One that is repeated replaces what its first attempt wrote.
    """
    spark = documents.sparkSession
    earlier, found = _shapes(spark, target, before=load), path_occurrences(documents, text_col)
    shapes = f"{target}/shapes/v={load}"
    merge_occurrences(found if earlier is None else earlier.unionByName(found)).coalesce(1).write.mode("overwrite").parquet(shapes)
    schema = infer_schema(spark.read.parquet(shapes), keep_empty=True)
    records = json_records(documents, text_col).where(is_object(F.col("record")))
    # An object without fields can't be stored as a struct.
    dtype = schema if schema.fields else MapType(StringType(), StringType())
    rows = records.select(
        "file_name", "idx", bind("record", dtype, any_as_text=True).alias("record"),
        F.lit(hashlib.sha256(schema.json().encode()).hexdigest()[:16]).alias("schema"), F.lit(load).alias("load"),
    )
    # The cast names no other types: it notes the fields' JSON keys, which the files keep with their schema.
    rows = rows.withColumn("record", F.col("record").cast(dtype))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("schema", "load").parquet(f"{target}/rows")


def current_schema(spark: SparkSession, target: str) -> StructType:
    """The schema that covers all stored documents."""
    shapes = _shapes(spark, target)
    return StructType([]) if shapes is None else infer_schema(shapes)


def read_documents(spark: SparkSession, target: str) -> DataFrame:
    """All stored records with the current schema: file_name, idx and the record."""
    schema = current_schema(spark, target)
    table = spark.createDataFrame([], "file_name string, idx int").withColumn("record", F.lit(None).cast(schema))
    for name in subfolders(spark, f"{target}/rows", "schema="):
        rows = spark.read.parquet(f"{target}/rows/{name}")
        record = widened(F.col("record"), rows.schema["record"].dataType, schema)
        table = table.unionByName(rows.select("file_name", "idx", record.alias("record")))
    return table


def _field(name: str, value: Column) -> Column:
    return value.getField(name)


def count_values(records: DataFrame, column: str = "record") -> DataFrame:
    """One row per node of a struct column's schema: path, data_type and its number of non-null values."""
    counts = []

    def visit(dtype: DataType, path: str, values: Column) -> None:
        """``values`` is the array of a row's values at the path."""
        if path:
            name = {StructType: "struct", ArrayType: "array"}.get(type(dtype), dtype.simpleString())
            present = F.sum(F.size(F.filter(values, lambda v: v.isNotNull())).cast("bigint"))
            counts.append(F.struct(F.lit(path).alias("path"), F.lit(name).alias("data_type"), F.coalesce(present, F.lit(0)).alias("values")))
        if isinstance(dtype, StructType):
            for field in dtype.fields:
                below = f"{path}.{key_segment(_key(field))}" if path else key_segment(_key(field))
                visit(field.dataType, below, F.transform(values, partial(_field, field.name)))
        elif isinstance(dtype, ArrayType):
            visit(dtype.elementType, path + "[]", F.flatten(F.filter(values, lambda v: v.isNotNull())))

    visit(records.schema[column].dataType, "", F.array(column))
    if not counts:
        return records.sparkSession.createDataFrame([], "path string, data_type string, values bigint")
    return records.agg(F.array(*counts).alias("nodes")).select(F.inline("nodes"))
