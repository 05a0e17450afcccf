"""Analytics over periodic snapshot data on Spark.

The package turns decennial count files (population by area and decade) into
typed tables and answers questions over them: period totals, growth and rank,
regional and category roll-ups, back-tests and multi-step forecasts. Every
operation is a function from DataFrames to DataFrames, so Catalyst plans the
whole job and nothing passes through the Spark driver.

Sub-packages:

* ``sources``   - readers for raw archive lines, layouts and typed tables
* ``sinks``     - report and table writers
* ``functions`` - column expressions (exact percentages, safe casts, models)
* ``operators`` - record resolution, panels, growth, forecasts, roll-ups
* ``plans``     - named questions over a folder of tables
* ``streaming`` - incremental ingest and running totals
"""

__version__ = "0.1.0"
