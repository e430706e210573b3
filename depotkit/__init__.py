"""depotkit: warehouse-logistics data jobs expressed as Spark DataFrame plans.

Item state logs, office change messages, the loss mart and write-off data
quality reports are built from small composable pieces:

* ``sources``   - table, dimension, topic and JDBC readers and writers
* ``functions`` - column-level helpers (JSON, sentinels, time stamps)
* ``operators`` - DataFrame -> DataFrame operators (latest-by-key, any-join,
  skew-safe ordered scans, profiles, graph components)
* ``streaming`` - Structured Streaming jobs built on the same operators
* ``plans``     - the named jobs: each takes ``(spark, data_dir)`` and
  returns a DataFrame
"""

__version__ = "0.1.0"
