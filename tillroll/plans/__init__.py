"""End-to-end jobs taking ``(spark, folder)`` and returning a DataFrame."""
