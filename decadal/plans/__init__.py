"""Named jobs over a folder of tables, each ``(spark, base_dir) -> DataFrame``."""
