"""Jobs over a lakehouse folder: each takes ``(spark, tables_dir)``,
reads the stored tables it needs and returns the result DataFrame."""
