"""comove: monthly co-movement of survey indicators and market prices, on Spark.

The package rolls daily price bars up to calendar periods, aligns them with
monthly indicator readings for every pairing of a series with an instrument,
and derives returns, ranges, z-scores and rolling correlations.  Everything is
a DataFrame-to-DataFrame function built from Spark's own expressions, so
Catalyst plans, prunes and pushes down the whole job.

Layout:

* ``sources``   - declared schemas, Parquet/CSV readers and writers, versioned
                  snapshots, the wide-download flattener.
* ``functions`` - column expressions (rounding, percent change, labels, text).
* ``operators`` - composable DataFrame operators (curation, resampling,
                  alignment, windows, statistics).
* ``plans``     - end-to-end jobs that read a data folder and return a result.
* ``streaming`` - Structured Streaming jobs that keep results current.
"""

__version__ = "0.1.0"
