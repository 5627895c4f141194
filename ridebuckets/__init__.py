"""Daily bucket profiles of large trip tables, built on Spark DataFrames.

The library answers one family of questions about a table of timestamped
records with an integer category and an amount -- for taxi trips: pickup
time, passenger count and fare total:

* what share of each day's trips fell into each passenger-count bucket,
* what the most and least expensive trip in each bucket was,
* how that looks with fixed buckets (unknown, 0, 1, 2, 3, 4+) or with one
  bucket per count up to the largest seen.

Every report is a plain ``DataFrame -> DataFrame`` function built from
built-in Spark operators, so Catalyst prunes columns, pushes the date window
into the Parquet scan and aggregates map-side before the only shuffle.

Subpackages:

``functions``  column expressions: pickup day, bucket predicates, shares.
``operators``  grouping, pivoting and the general bucket profile.
``sources``    table loading, the raw CSV line parser and the Parquet sink.
``plans``      the named reports and end-to-end jobs built from the above.
``streaming``  the same reports kept current over an arriving trip feed.
"""

__version__ = "0.1.0"
