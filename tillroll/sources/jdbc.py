"""Reading the star schema from a relational warehouse over JDBC.

Each table is read by ``numPartitions`` parallel queries, each covering one
range of a numeric key (Spark adds ``key IS NULL`` to the first range and
leaves the outer ranges open, so every stored row is read exactly once
whatever bounds are chosen).  The bounds are taken from the table itself
with one ``min``/``max`` query.  Keys: the fact by ``time_key`` (days spread
its rows evenly, unlike the skewed customer and product keys), the customer
dimension by ``customer_id``, the small dimensions as single reads.

Credentials are options supplied by the caller (``user``, ``password`` or a
driver-specific setting), never part of the code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.sources.tables import Star

# Partition key of each star table; None reads the table in one query.
PARTITION_KEYS = {
    "sales_fact": "time_key",
    "time_dim": None,
    "customer_dim": "customer_id",
    "country_dim": None,
    "product_dim": None,
}


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               options: dict[str, str]) -> tuple[int | None, int | None]:
    """The smallest and largest value of ``key`` in ``table``, read through JDBC."""
    row = (spark.read.format("jdbc").options(**options)
           .option("url", url)
           .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
           .load().first())
    return (None, None) if row is None else (row["lo"], row["hi"])


def partitioned_options(table: str, key: str | None, lower, upper,
                        num_partitions: int) -> dict[str, str]:
    """Reader options for a range-partitioned read of ``table`` on ``key``."""
    opts = {"dbtable": table}
    if key is None or lower is None or upper is None or num_partitions <= 1 or lower == upper:
        return opts
    opts.update({"partitionColumn": key, "lowerBound": str(lower),
                 "upperBound": str(upper), "numPartitions": str(num_partitions)})
    return opts


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema,
                    key: str | None = None, num_partitions: int = 1,
                    options: dict[str, str] | None = None) -> DataFrame:
    """One table over JDBC, cast to the fixed schema, optionally range-partitioned."""
    options = dict(options or {})
    lower = upper = None
    if key is not None and num_partitions > 1:
        lower, upper = key_bounds(spark, url, table, key, options)
    options.setdefault("fetchsize", "10000")  # some drivers otherwise hold a whole partition
    reader = spark.read.format("jdbc").options(**options).option("url", url)
    reader = reader.options(**partitioned_options(table, key, lower, upper, num_partitions))
    df = reader.load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_star_jdbc(spark: SparkSession, url: str, options: dict[str, str] | None = None,
                   fact_partitions: int = 64, dimension_partitions: int = 8,
                   tables: dict[str, str] | None = None) -> Star:
    """The five star tables from the warehouse; ``tables`` maps to other table names."""
    tables = tables or {}
    frames = {}
    for name, schema in schemas.STAR_SCHEMAS.items():
        key = PARTITION_KEYS[name]
        parts = fact_partitions if name == "sales_fact" else dimension_partitions
        frames[name] = read_jdbc_table(spark, url, tables.get(name, name), schema, key,
                                       parts if key else 1, options)
    return Star(**frames)
