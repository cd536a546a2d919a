"""rollcall: HR attendance and people-loading jobs as Spark DataFrame programs.

Sub-packages:

* ``functions`` - column expressions (value normalisation, text rendering).
* ``operators`` - DataFrame-to-DataFrame building blocks (select, count, dedup,
  size-checked joins, latest-version merge, runs of consecutive days).
* ``sources``   - readers and writers: literal rows, CSV files and landed CSV
  lines, remote CSV staging, Excel workbooks, JDBC, text folders.
* ``plans``     - the jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs over a landing folder.

The caller owns the SparkSession; nothing here creates or stops one.
"""

__version__ = "0.1.0"
