"""recordflow: Spark-native processing of delimited records, in files and in streams.

The package turns message topics into a wide-column cell table, extracts and
normalises fields of CSV and tab-separated exports, computes filtered totals
and counts per key, and reports file arrivals and changes. Every operator is
a plain ``Column -> Column`` or ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so it composes with ``DataFrame.transform`` and runs
unchanged on batch tables and on streams.

Sub-packages:

* ``functions`` - scalar column expressions (splitting, blanks, lenient casts,
  UTF-8 decoding, byte encodings, message rendering).
* ``sources``   - readers for text and CSV folders, topic streams and folder
  listings.
* ``operators`` - DataFrame operators (record shaping, sequence keys, cell
  upserts and retention, facility filters and totals, file changes, profiles).
* ``plans``     - end-to-end jobs over named tables in a folder.
* ``streaming`` - the cell table, micro-batch ingest and streaming jobs.
"""

__version__ = "0.1.0"
