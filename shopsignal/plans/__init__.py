"""Jobs and named queries: each wires sources to operators for one purpose.

Every named query is a function of ``(spark, source_dir)`` where ``source_dir``
holds the input tables as ``<name>.parquet``; jobs that store tables write them
under the shared checkpoint folder of the session.
"""
