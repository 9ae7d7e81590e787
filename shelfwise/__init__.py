"""shelfwise: retail sales and inventory analytics as Spark DataFrame jobs.

The package is organised by what the code is for:

- ``sources``    reading, validating and storing the star schema (Parquet, CSV)
- ``functions``  shared column expressions: exact rounding, calendar, distributed ranking
- ``operators``  DataFrame -> DataFrame analytics (sales, inventory, quality, forecast, reports)
- ``plans``      named jobs that read a star folder and run operators, and the batch refreshes
- ``streaming``  incremental jobs over landed feeds (current lines, daily mart, reorder alerts)
"""

__version__ = "0.1.0"
