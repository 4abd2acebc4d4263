"""tillroll: retail sales analytics on Spark DataFrames.

The package cleans raw invoice lines, loads them into a star schema, answers
dashboard questions over that star (headline figures, best sellers, revenue by
country and month), segments customers with k-means on recency, frequency and
spend, and forecasts monthly revenue with a linear trend.  Every operator is a
function from DataFrames to DataFrames built on Spark SQL expressions, so
Catalyst plans, prunes and pushes down the whole pipeline.

Layout:

* ``functions``  column expressions shared by the operators
* ``sources``    table readers, CSV/workbook/JDBC sources and sinks
* ``operators``  cleaning, dimensions, star joins, reporting, segmentation,
                 forecasting, approximate reports
* ``plans``      end-to-end jobs taking ``(spark, folder)``
* ``streaming``  Structured Streaming jobs over arriving invoice lines
"""

__version__ = "0.1.0"
