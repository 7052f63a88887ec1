"""Jobs over a folder of tables: each public function takes ``(spark, data_dir)`` and
returns the job's result DataFrame, with the documented defaults."""
