"""Incremental jobs over arriving order reports and bank movements.

Streaming aggregations run in update mode: the state store keeps each group's
running totals (no watermark, so a report of any lateness still counts), and
every micro-batch upserts the groups it changed into Parquet tables partitioned
by date, replacing only the partitions it touched.  A replayed micro-batch
writes the same full values again, so a restart never counts a row twice.
"""
