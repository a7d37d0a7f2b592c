"""Jobs and reports, grouped by subject.

Modules provide up to three layers. Transformations take and return DataFrames. ``run_*`` jobs take
DataFrames or paths, write their outputs and return a ``JobResult``; the CLI calls these. Queries
take ``(spark, data_dir)`` and run with default parameters on a directory of tables, writing only
to scratch space.
"""
