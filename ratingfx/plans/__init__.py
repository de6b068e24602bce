"""Jobs that chain the operators over the rating tables and keep their results.

Each job function takes ``(spark, data_dir)``, reads the tables found in
``data_dir`` and returns a DataFrame. Intermediate and final tables are written
once to a workspace below ``spark.checkpoint.dir``; a rerun after a stop reads
the committed tables instead of recomputing them.
"""
