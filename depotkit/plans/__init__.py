"""The named jobs. Each is a function ``job(spark, data_dir)`` returning a
DataFrame; ``data_dir`` holds the tables as ``<name>.parquet``.

* ``items``     - item state log and current-state table
* ``item_views`` - items across sources and moments
* ``writeoffs`` - write-off data-quality profile and analyses
* ``loss``      - loss mart refresh, read, hand-off and sync
* ``offices``   - office change messages and the office dimension
* ``office_loads`` - the dimension's loads, changes and history
* ``topics``    - topic statistics, replay and publishing
* ``streams``   - the streaming jobs and end-to-end pipelines
"""
