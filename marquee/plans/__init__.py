"""End-to-end jobs over a catalogue root folder.

Every job takes ``(spark, root)``, where ``root`` holds the catalogue tables
as ``<name>.parquet``, and returns its result as a DataFrame. Jobs that must
store something (keyed tables, dumps, logs) write under the cluster's shared
checkpoint folder and return what they read back.
"""
