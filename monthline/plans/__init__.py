"""End-to-end jobs.

Every public function here takes ``(spark, base_dir, ...)``: ``base_dir`` is a
folder holding the tables as ``<name>.parquet``.  Jobs that write (loaders,
repairs, exports) write under the session's work folder and return the
published result as a DataFrame.
"""
