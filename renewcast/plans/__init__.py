"""Ready-made jobs over a folder of exports.

Each public function takes ``(spark, data_dir)`` -- the folder holding one
``<export>.parquet`` per table -- and returns the result DataFrame, lazily,
so callers decide whether to write, show or count it.
"""
