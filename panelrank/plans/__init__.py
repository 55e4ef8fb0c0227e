"""Jobs and reports, organized by domain.

Jobs take their inputs and output directories as arguments. Each domain also provides queries: functions of
``(spark, data_dir)`` that read ``DATA_DIR/TABLE.parquet``, run a job or report with its defaults, and
return the result. Queries write intermediate output to a scratch directory on shared storage.
"""
