"""Writing intermediate tables to the shared folder, so later steps survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Deletes a query's shuffle files when it ends; otherwise they stay until the driver collects garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Lets Spark drop rows that can't have a partner before a join shuffles them, by a Bloom filter of the other
# side's keys (4 MB, made for four million keys). That side needs a condition for Spark to try.
_BLOOM = "spark.sql.optimizer.runtime.bloomFilter."
FILTERED_JOINS = {
    f"{_BLOOM}enabled": "true",
    f"{_BLOOM}applicationSideScanSizeThreshold": "0",
    f"{_BLOOM}creationSideThreshold": "10g",
    f"{_BLOOM}expectedNumItems": "4000000",
    f"{_BLOOM}numBits": "33554432",
}


def stored(df: DataFrame, folder: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to ``folder`` as Parquet and return a scan of what was written.

    Later steps read the files instead of recomputing them, and joins on the scan get an exchange
    of their own, which adaptive execution can split when a key is hot. What was shuffled for the
    write is deleted after it, so a job of many steps needs the disk of one. ``settings`` of the session
    hold for the write only.
    """
    conf = df.sparkSession.conf
    settings = {CLEAN_SHUFFLES: "true"} | (settings or {})
    before = {key: conf.get(key, None) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        df.write.parquet(folder)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
