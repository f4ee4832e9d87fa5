"""Runnable jobs over a folder of tables.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds one
``<table>.parquet`` per table (``tracking``, ``tracking_resends``,
``publishers``, ``job_posts``, ``campaign_rollup``, ``etl_runs``), and returns
a DataFrame. Jobs that keep state write it to a fresh folder under
``spark.checkpoint.dir``.
"""
