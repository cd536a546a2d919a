"""The jobs. Each public job is a function of ``(spark, tables_dir)`` that reads
the Parquet tables it needs from ``tables_dir`` and returns a DataFrame.

Jobs that write (text folders, database tables, curated tables) write under a
fresh folder of the shared root (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""
