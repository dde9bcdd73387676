"""recordfold: consolidate, backfill and copy time-stamped records with Spark.

The library turns raw document-store dumps (one JSON envelope per line) into a
canonical table of sensor readings, merges duplicate copies column by column,
finds the gap between a finished migration and a live feed, checks document
copies and bulk loads, and shapes rows as bulk actions or dump lines.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so it composes with ``DataFrame.transform`` and runs on a
cluster unchanged.
"""

__version__ = "0.1.0"
