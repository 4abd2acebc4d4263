"""JDBC reader options: range partitions only when they make sense."""

from tillroll.sources.jdbc import PARTITION_KEYS, partitioned_options


def test_range_partitioned_fact():
    opts = partitioned_options("sales_fact", "time_key", 20231201, 20251130, 64)
    assert opts == {"dbtable": "sales_fact", "partitionColumn": "time_key",
                    "lowerBound": "20231201", "upperBound": "20251130", "numPartitions": "64"}


def test_single_read_when_no_range():
    assert partitioned_options("t", "k", None, None, 8) == {"dbtable": "t"}
    assert partitioned_options("t", "k", 5, 5, 8) == {"dbtable": "t"}
    assert partitioned_options("t", None, 1, 9, 8) == {"dbtable": "t"}
    assert partitioned_options("t", "k", 1, 9, 1) == {"dbtable": "t"}


def test_every_star_table_has_a_plan():
    assert set(PARTITION_KEYS) == {"sales_fact", "time_dim", "customer_dim", "country_dim",
                                   "product_dim"}
