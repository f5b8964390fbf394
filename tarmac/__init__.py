"""tarmac: Spark-native batch and streaming jobs for word counts over text files
and delay analysis over on-time flight records.

Subpackages:

* ``functions``  column expressions (tokens, strict number/date parsing, CSV fields, row keys)
* ``sources``    readers and writers (tables, text files with byte offsets, keyed table versions)
* ``operators``  DataFrame -> DataFrame building blocks (word tallies, flight legs, monthly delays,
                 data quality, graphs, sketches, models)
* ``plans``      end-to-end jobs taking ``(spark, root)``, ``root`` being a folder of Parquet tables
* ``streaming``  Structured Streaming versions of the jobs, restartable from their checkpoints
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
