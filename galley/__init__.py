"""galley: warehouse-style ELT for a food-truck point-of-sale dataset, on Spark.

The library loads staged CSV files into typed raw tables with a per-file audit,
builds harmonized and analytics views over orders and loyalty members, answers
exact-decimal and semi-structured (variant) queries, registers SQL scalar and
table functions, and runs update, purge, copy and point-in-time read jobs over
versioned Parquet tables.  Everything is a function over Spark DataFrames;
Catalyst and AQE choose the physical plan.
"""

__all__ = ["catalog", "warehouse"]
