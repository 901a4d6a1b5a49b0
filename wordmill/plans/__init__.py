"""End-to-end jobs.  Each public ``*_job`` style function takes ``(spark, data_dir)``."""
