"""landkeep: land, route and compact event records with Spark.

Batch and streaming jobs share one set of column functions and DataFrame
operators: shape messages and counter values into user records, window them
by event or source time, route them to Avro or Parquet folders by field,
window or local calendar day, compact many small fragments into one file per
day, and count words in text.
"""
