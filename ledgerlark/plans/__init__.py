"""Named queries and batch jobs over a folder of tables.

Every public function here takes ``(spark, folder)`` and returns a DataFrame;
the folder holds one ``<table>.parquet`` per table.  Jobs that write outputs
also take the output folder as an argument and write nothing else.
"""
