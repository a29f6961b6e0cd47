"""Ready-to-run jobs over one warehouse folder holding the tables as ``<name>.parquet``.

Each job is a function of ``(spark, tables_dir)`` that returns its result as a
DataFrame.  Jobs that maintain a store or a published report work on copies
made under the session's shared checkpoint folder, so the source tables are
never changed.
"""
