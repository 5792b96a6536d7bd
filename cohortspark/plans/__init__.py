"""End-to-end jobs ``(spark, root) -> DataFrame`` over a folder of Parquet tables."""
