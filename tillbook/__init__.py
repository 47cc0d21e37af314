"""Order analytics, data quality and order processing for a retailer, on Apache Spark.

``plans`` contains the read-only queries, ``jobs`` the batch jobs that write tables, ``streaming`` their streaming
counterparts and ``models`` the ML scoring models. They are built from ``operators`` (skew-safe transformations),
``functions`` (column expressions) and ``sources`` (reading and publishing tables).
"""

from tillbook.session import build_session
from tillbook.sources.tables import Tables
from tillbook.sources.warehouse import Warehouse, changing, open_tables

__all__ = ["Tables", "Warehouse", "build_session", "changing", "open_tables"]
