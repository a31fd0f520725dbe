"""nestflow: turn nested JSON into tables, and run a link-shortening store, on Spark.

The package is a set of plain functions from DataFrames to DataFrames, grouped as

* ``sources``   - reading JSON files, splitting them into records, and table I/O;
* ``functions`` - column expressions: JSON paths, strict binding, base-62 codes, URI checks;
* ``operators`` - reshaping, numbering, schema discovery, link and campaign operators;
* ``plans``     - end-to-end jobs and the named queries built from the operators;
* ``streaming`` - Structured Streaming versions of the ingest, shorten and resolve jobs.
"""

__version__ = "0.1.0"
