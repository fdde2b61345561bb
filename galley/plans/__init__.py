"""Named queries: each is a function from DataFrames (or a source folder) to a DataFrame.

- ``menu``: prices, profits, price functions and the menu's health documents.
- ``marts``: the harmonized and analytics order and loyalty views.
- ``reports``: sales by brand, city, channel, franchisee, truck, item and location.
- ``session_queries``: tables by name and Spark SQL text over them.
- ``loading``: stage listing, validation and loads into the raw zone.
- ``versions``: changes on copies, point-in-time reads, clones, restore and retention.
- ``materialized``: stored query results with an explicit refresh.
"""
