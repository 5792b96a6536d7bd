"""cohortspark: clinical cohort, vital-sign, note-topic and risk-model jobs on Spark.

The library is a set of functions from DataFrames to DataFrames (``operators``),
table readers and writers (``sources``), column expressions and code sets
(``functions``), end-to-end jobs that read a folder of tables (``plans``) and
incremental versions of the cohort jobs (``streaming``).
"""

__version__ = "0.1.0"
