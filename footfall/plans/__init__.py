"""Spark jobs: functions that take `(spark, data_dir)`, read the raw tables and return a result.

Jobs that persist their output also accept a `warehouse` directory, defaulting to scratch storage.
Jobs that depend on the current time accept it as `as_of`, so any day's report can be reproduced.
"""
