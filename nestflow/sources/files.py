"""JSON file sources: whole-file scans, Spark's own JSON reader, and strict record splitting.

Whole-file and multi-line reads cannot split a file, so parallelism comes from the number of
files. Everything after the scan works on a text column, so tables that already hold file bodies
(one row per file) and folders of files share the same operators.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestflow.functions.json import as_written, bind, is_strict_json, strict_json_records
from nestflow.session import new_work_dir


class MalformedInput(Exception):
    """Raised when a load that must be all-or-nothing meets a file that is not strict JSON."""


def scan_whole_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """One row per file below ``root``: (file_name relative to root, text byte for byte).

    Files whose base name starts with ``_`` or ``.`` are skipped by Spark's file listing.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    return _named_texts(spark, reader.text(root.rstrip("/"), wholetext=True), root).select("file_name", "text")


def stream_whole_files(spark: SparkSession, root: str, pattern: str = "*", files_per_batch: int = 1000) -> DataFrame:
    """A stream of the files that arrive below ``root``: (file_name relative to root, text, modified_at).

    Each file is read once, so it should be moved into the folder when it is complete. Files whose base
    name starts with ``_`` or ``.`` are skipped.

    The stream belongs to a session of its own with the present settings of ``spark``, so its query is
    listed in ``streams`` of that session.
    """
    reader = _listing_session(spark).readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _named_texts(spark, reader.text(root.rstrip("/"), wholetext=True), root)


def _listing_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that looks up the files of a batch in a few tasks.

    Otherwise Spark starts a task for each file, which takes longer than to read it. A stream takes this
    setting from the session that it was made in, each time it reads a batch.
    """
    session, key = spark.newSession(), "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    tasks = 4 * spark.sparkContext.defaultParallelism
    session.conf.set(key, min(tasks, int(spark.conf.get(key))))
    return session


def _named_texts(spark: SparkSession, texts: DataFrame, root: str) -> DataFrame:
    modified = F.col("_metadata.file_modification_time").alias("modified_at")
    df = texts.select(F.col("_metadata.file_path").alias("_path"), F.col("value").alias("text"), modified)
    # The listed path is a URI (file:/..., s3a://...), in which only % escapes stand for other characters.
    path = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")
    below = path.substr(F.lit(len(_absolute_path(spark, root.rstrip("/"))) + 2), F.length(path))
    return df.select(below.alias("file_name"), "text", "modified_at")


def _absolute_path(spark: SparkSession, folder: str) -> str:
    """The folder's full path in its file system, without scheme and host."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(path).toUri().getPath().rstrip("/")


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read multi-line JSON files with Spark's own schema inference.

    Keys that differ only in case (``user`` and ``User``) are distinct JSON keys, but a session
    that resolves names ignoring case cannot tell the columns apart. Such files are read in a
    case-sensitive scope, the later of two such columns is renamed with a ``__2`` suffix, and the
    result is written once below the session's shared folder and read back from there.
    """
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        # Inference reads every file, so it runs once, in the scope that accepts all keys.
        schema = spark.read.json(path, multiLine=True).schema
    finally:
        spark.conf.set(key, before)
    try:
        return spark.read.schema(schema).json(path, multiLine=True)
    except AnalysisException as exc:
        if "COLUMN_ALREADY_EXISTS" not in str(exc):
            raise
    spark.conf.set(key, "true")
    try:
        df = spark.read.schema(schema).json(path, multiLine=True)
        names, seen = [], set()
        for name in df.columns:
            unique, n = name, 2
            while unique.lower() in seen:
                unique, n = f"{name}__{n}", n + 1
            seen.add(unique.lower())
            names.append(unique)
        out = f"{new_work_dir(spark, 'inferred')}/records"
        df.toDF(*names).write.parquet(out)
    finally:
        spark.conf.set(key, before)
    return spark.read.parquet(out)


def scan_json_with_schema(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read multi-line JSON files with a given schema; absent or mistyped fields read NULL."""
    return spark.read.schema(schema).json(path, multiLine=True)


def split_malformed(df: DataFrame, text_col: str = "body") -> tuple[DataFrame, DataFrame]:
    """(well-formed, malformed) rows by strict JSON parsing of ``text_col``."""
    ok = is_strict_json(text_col)
    return df.filter(ok), df.filter(~ok)


def ensure_well_formed(df: DataFrame, text_col: str = "body", name_col: str = "file_name") -> None:
    """Fail before any write when some file is not strict JSON (one pass over all files)."""
    bad = df.filter(~is_strict_json(text_col)).select(name_col).limit(5).collect()
    if bad:
        names = ", ".join(str(r[0]) for r in bad)
        raise MalformedInput(f"files are not strict JSON: {names}")


def json_records(
    df: DataFrame, text_col: str = "body", keep: tuple[str, ...] = ("file_name",), exact_numbers: bool = False
) -> DataFrame:
    """One row per record of every well-formed document: (*keep, idx, record variant).

    A root array gives one record per element, in order (null and scalar elements included, an
    empty array none); any other root gives one record with idx 0. Malformed texts give no row. For
    ``exact_numbers`` see ``strict_json_records``.
    """
    return df.select(*keep, F.posexplode(strict_json_records(text_col, exact_numbers)).alias("idx", "record"))


def records_as_text(records: DataFrame) -> DataFrame:
    """Records with their JSON text instead of the variant value."""
    return records.withColumn("record", as_written(F.to_json("record")))


def read_records_with_schema(df: DataFrame, schema: StructType, text_col: str = "body", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Records bound to a declared schema: (*keep, idx, *schema fields).

    Malformed texts give one row with idx and all fields NULL; records that are not objects give
    a row of NULL fields; values of the wrong kind read NULL (see ``bind``).
    """
    parsed = df.select(*keep, strict_json_records(text_col).alias("_records"))
    # One scan: every text becomes an array of (idx, record) pairs, a malformed one a single pair
    # of NULLs, and the pairs are inlined to rows (an empty root array gives none).
    missing = F.struct(F.lit(None).cast("int").alias("idx"), F.lit(None).cast("variant").alias("_record"))
    indexed = F.transform("_records", lambda rec, i: F.struct(i.alias("idx"), rec.alias("_record")))
    records = parsed.select(*keep, F.inline(F.coalesce(indexed, F.array(missing))))
    bound = bind("_record", schema).alias("_bound")
    return records.select(*keep, "idx", bound).select(*keep, "idx", "_bound.*")
