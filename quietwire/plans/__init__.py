"""Jobs composed from operators; ``name(spark, data_dir)`` returns one job's result."""
