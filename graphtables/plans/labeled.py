"""Labelled node scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType

from ..sources.labeled_nodes import nodes_from_tables, scan_labeled_nodes
from ..sources.tables import read_table

LABELED_USER_SCAN_SQL = "SELECT name, age, sex FROM graph_nodes WHERE list_contains(labels, 'user')"


def labeled_user_scan(spark: SparkSession, data_dir: str, label: str = "user") -> DataFrame:
    """Name, age and sex of every exported node carrying ``label``."""
    nodes = read_table(spark, data_dir, "graph_nodes", ["node_id", "labels", "name", "age", "sex"])
    return scan_labeled_nodes(nodes, label, ["name", "age", "sex"])


CUSTOMER_SUPPLIER_LABELED_NODES_SQL = """SELECT c_name AS name, c_nationkey AS nation, c_mktsegment AS segment FROM customer"""


def customer_supplier_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and suppliers as one labelled node table."""
    customer = read_table(spark, data_dir, "customer", ["c_name", "c_nationkey", "c_mktsegment"])
    supplier = read_table(spark, data_dir, "supplier", ["s_name", "s_nationkey"])
    return nodes_from_tables([
        (customer, "customer", {"name": "c_name", "nation": "c_nationkey", "segment": "c_mktsegment"}),
        (supplier, "supplier", {"name": "s_name", "nation": "s_nationkey"}),
    ])


def customer_supplier_labeled_nodes(spark: SparkSession, data_dir: str, label: str = "customer") -> DataFrame:
    """Name, nation and segment of the nodes with ``label`` in the customer/supplier table."""
    return scan_labeled_nodes(customer_supplier_nodes(spark, data_dir), label, ["name", "nation", "segment"],
                              {"name": StringType(), "nation": IntegerType(), "segment": StringType()})
