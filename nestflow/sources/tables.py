"""Reading and writing stored tables: Parquet paths, catalog tables and JDBC targets.

A ``target`` is a Parquet path (anything with a ``/``), ``jdbc:<url>#<table>`` or a catalog table
name. Writes go through the DataFrame writer, so every executor writes its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def is_path(target: str) -> bool:
    return "/" in target and not target.startswith("jdbc:")


def _jdbc_parts(target: str) -> tuple[str, str]:
    url, _, table = target.partition("#")
    if not table:
        raise ValueError("a JDBC target is written 'jdbc:<url>#<table>'")
    return url, table


def scan_table(spark: SparkSession, target: str, id_bounds: tuple[int, int] | None = None, partitions: int = 8) -> DataFrame:
    """Read a stored table. JDBC reads are split on ``id`` when bounds are given."""
    if target.startswith("jdbc:"):
        url, table = _jdbc_parts(target)
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
        if id_bounds is not None:
            reader = (
                reader.option("partitionColumn", "id")
                .option("lowerBound", id_bounds[0])
                .option("upperBound", id_bounds[1])
                .option("numPartitions", partitions)
            )
        return reader.load()
    if is_path(target):
        # Files written before a column was added read NULL there.
        return spark.read.option("mergeSchema", "true").parquet(target)
    return spark.table(target)


def table_exists(spark: SparkSession, target: str) -> bool:
    if is_path(target):
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(target)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)
    if target.startswith("jdbc:"):
        try:
            scan_table(spark, target).schema
            return True
        except Exception:
            return False
    return spark.catalog.tableExists(target)


def ensure_table(spark: SparkSession, target: str, schema: StructType | str) -> bool:
    """Create the table if it does not exist; leave an existing one alone. True if created."""
    if table_exists(spark, target):
        return False
    empty = spark.createDataFrame([], schema)
    write(empty, target, mode="ignore")
    return True


def write(df: DataFrame, target: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write by column name to a Parquet path, a catalog table or a JDBC table."""
    if target.startswith("jdbc:"):
        url, table = _jdbc_parts(target)
        df.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table).save()
        return
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_path(target):
        writer.parquet(target)
    else:
        writer.saveAsTable(target)


def align_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order, by name; columns missing from ``df`` are NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def append_rows(df: DataFrame, target: str, check_empty: bool = True) -> int:
    """Append rows by column name, without de-duplication; returns the number of rows written.

    Empty input writes nothing (not even a new table). Columns the table has and the rows lack are
    written as NULL. The count comes from an observation attached to the write itself, so the rows
    are computed once.
    """
    if check_empty and df.isEmpty():
        return 0
    spark = df.sparkSession
    if table_exists(spark, target) and not target.startswith("jdbc:"):
        df = align_to(df, scan_table(spark, target).schema)
    observation = Observation("append_rows")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    write(observed, target, mode="append")
    return int(observation.get["rows"])


def publish_files(spark: SparkSession, written: str, target: str) -> None:
    """Move the files of a finished Parquet write into the stored table at ``target``, without copying rows.

    Both paths lie in one file system. A first load becomes visible at once; files of a later load are
    renamed one by one, as Spark does when it commits a write.
    """
    jvm = spark.sparkContext._jvm
    source, table = (jvm.org.apache.hadoop.fs.Path(p) for p in (written, target))
    store = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(table):
        store.mkdirs(table.getParent())
        moves = [(source, table)]
    else:
        files = [f.getPath() for f in store.listStatus(source) if f.getPath().getName().startswith("part-")]
        moves = [(f, jvm.org.apache.hadoop.fs.Path(table, f.getName())) for f in files]
    for start, end in moves:
        if not store.rename(start, end):
            raise OSError(f"could not move {start} to {end}")


def subfolders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the folders in ``folder`` that start with ``prefix``, sorted; none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(path):
        return []
    names = [s.getPath().getName() for s in store.listStatus(path) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def finished_versions(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the ``v=<number>`` folders whose write has finished, sorted."""
    jvm = spark.sparkContext._jvm
    store = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = lambda name: store.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS"))
    return sorted(int(name[2:]) for name in subfolders(spark, folder, "v=") if finished(name))


def evolve_table(spark: SparkSession, target: str, schema: StructType) -> list[str]:
    """Add the columns of ``schema`` that the stored table lacks, as nullable; drop nothing.

    The target is a catalog table or a Parquet path. Returns the names of the columns added; a second
    run adds none. A column that exists with another type raises ``ValueError``: retyping stored data
    is not an evolution this job makes.
    """
    existing = {f.name.lower(): f.dataType for f in scan_table(spark, target).schema.fields}
    retyped = [f.name for f in schema.fields if f.name.lower() in existing and existing[f.name.lower()] != f.dataType]
    if retyped:
        raise ValueError(f"columns stored with another type: {', '.join(retyped)}")
    missing = [f for f in schema.fields if f.name.lower() not in existing]
    if missing and is_path(target):
        # A path has no catalog entry: its schema is that of all its files, so an empty one adds columns.
        columns = StructType([StructField(f.name, f.dataType) for f in missing])
        write(spark.createDataFrame([], columns).coalesce(1), target)
    elif missing:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {target} ADD COLUMNS ({columns})")
    return [f.name for f in missing]
