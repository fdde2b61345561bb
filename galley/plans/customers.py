"""Loyalty members rated by their orders, and cities compared as markets."""

from __future__ import annotations

import os
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galley.catalog import read_table
from galley.functions.scalar import MONEY
from galley.warehouse import new_run_root

SCORES = 5
_STEPS = 64


def score_bounds(rows: DataFrame, value: Column) -> dict[int, int | Decimal]:
    """The least value of each score from 2 to 5 that occurs, where the score tells how many rows have a lower value.

    Equal values are counted first.  A fixed function of the value puts each into one of many
    narrow ranges, so no task sorts all values; at most four bounds come out.
    """
    size = value.cast("double")
    span = F.signum(size) * F.floor(F.log2(1 + F.abs(size)) * _STEPS)
    counted = rows.groupBy(value.alias("_value")).agg(F.count(F.lit(1)).alias("_rows"), F.first(span).alias("_range"))
    one = Window.partitionBy(F.lit(0))  # over the ranges, whose number doesn't grow with the rows
    ranges = counted.groupBy("_range").agg(F.sum("_rows").alias("_in_range")).select(
        F.col("_range").alias("_r"), F.sum("_in_range").over(one).alias("_all"),
        (F.sum("_in_range").over(one.orderBy(F.col("_range").asc_nulls_first())) - F.col("_in_range")).alias("_before"),
    )
    within = F.sum("_rows").over(Window.partitionBy("_range").orderBy("_value")) - F.col("_rows")
    placed = counted.withColumn("_within", within).join(ranges, F.col("_range").eqNullSafe(F.col("_r")))
    score = 1 + F.floor(F.lit(SCORES) * (F.col("_before") + F.col("_within")) / F.col("_all")).cast("int")
    least = placed.groupBy(score.alias("score")).agg(F.min("_value").alias("least")).where("score > 1")
    return dict(least.collect())


def member_scores(members: DataFrame) -> DataFrame:
    """``members`` with scores from 1 to 5 for recency, frequency and value; null is lower than every value."""

    def score(value: Column) -> Column:
        reached = (F.when(value >= F.lit(least), score) for score, least in score_bounds(members, value).items())
        return F.greatest(F.lit(1), F.lit(1), *reached)

    return members.select(
        "*", score(F.unix_date("last_order_date")).alias("recency_score"), score(F.col("orders")).alias("frequency_score"),
        score(F.col("total_sales")).alias("value_score"),
    )


def member_orders(customer_loyalty: DataFrame, order_header: DataFrame) -> DataFrame:
    """Each member's last order date, number of orders and sales; exact repeats of an order row count once."""
    return (
        order_header.where(F.col("customer_id").isNotNull()).distinct().groupBy("customer_id").agg(
            F.to_date(F.max("order_ts")).alias("last_order_date"), F.count_distinct("order_id").alias("orders"),
            F.sum("order_total").cast(MONEY).alias("total_sales"),
        ).join(customer_loyalty.select("customer_id"), "customer_id", "left_semi")
    )


def compare_cities(country: DataFrame, truck: DataFrame, customer_loyalty: DataFrame, order_header: DataFrame) -> DataFrame:
    """Inhabitants, trucks, members and orders of each city, and of what belongs to none.

    Trucks, members and orders are counted by city before they meet the rows of ``country``.
    """
    cities = country.select(F.col("city").alias("_city"), F.col("country").alias("_country")).dropna().distinct()

    def by_city(rows: DataFrame, city: str, **measures: Column) -> DataFrame:
        placed = rows.join(cities, (F.col(city) == F.col("_city")) & (F.col("country") == F.col("_country")), "left")
        none = {"trucks": F.lit(0), "members": F.lit(0), "orders": F.lit(0), "revenue": F.lit(None).cast(MONEY)}
        return placed.groupBy("_city", "_country").agg(*(measures.get(n, e).alias(n) for n, e in none.items()))

    trucks = truck.select("truck_id", "primary_city", "country")
    orders = order_header.distinct().select("order_id", "truck_id", "order_total").join(trucks, "truck_id", "left")
    counted = reduce(DataFrame.union, [
        by_city(trucks, "primary_city", trucks=F.count_distinct("truck_id")),
        by_city(customer_loyalty, "city", members=F.count_distinct("customer_id")),
        by_city(orders, "primary_city", orders=F.count_distinct("order_id"), revenue=F.sum("order_total").cast(MONEY)),
    ]).groupBy("_city", "_country").agg(*(F.sum(n).alias(n) for n in ("trucks", "members", "orders", "revenue")))

    number = F.trim(F.replace("city_population", F.lit(","), F.lit("")))
    inhabitants = F.when(number.rlike(r"^[+-]?[0-9]+\z"), number.try_cast("bigint"))
    same = (F.col("city") == F.col("_city")) & (F.col("country") == F.col("_country"))
    known = country.select("city_id", "city", "country", inhabitants.alias("inhabitants"))
    elsewhere = counted.where(F.col("_city").isNull())
    listed = known.join(counted, same, "left").unionByName(elsewhere, allowMissingColumns=True)
    return listed.select(
        *known.columns, *(F.coalesce(n, F.lit(0)).alias(n) for n in ("trucks", "members", "orders")),
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.try_divide(1000.0 * F.coalesce("orders", F.lit(0)), F.col("inhabitants")).alias("orders_per_1000"),
    )


# ---------------------------------------------------------------- jobs over a source folder

def score_members(spark: SparkSession, source: str) -> DataFrame:
    """Score every loyalty member by how recently, how often and for how much they ordered.

    The members' totals are written once, since each score reads them again.
    """
    path = os.path.join(new_run_root(spark, "member-orders"), "members")
    members = member_orders(read_table(spark, source, "customer_loyalty"), read_table(spark, source, "order_header"))
    members.write.parquet(path)
    return member_scores(spark.read.schema(members.schema).parquet(path))


def city_market(spark: SparkSession, source: str) -> DataFrame:
    """Compare the cities by inhabitants, trucks, members and orders, to see where another truck would pay."""
    return compare_cities(*(read_table(spark, source, t) for t in ("country", "truck", "customer_loyalty", "order_header")))


# ---------------------------------------------------------------- SQL stating each result (DuckDB dialect)

SCORE_MEMBERS_SQL = """
WITH m AS (
  SELECT customer_id, CAST(max(order_ts) AS DATE) AS last_order_date, count(DISTINCT order_id) AS orders,
         sum(order_total) AS total_sales
  FROM (SELECT DISTINCT * FROM order_header)
  WHERE customer_id IN (SELECT customer_id FROM customer_loyalty)
  GROUP BY customer_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY total_sales NULLS FIRST) - 1) // count(*) OVER ()
FROM m"""

CITY_MARKET_SQL = """
WITH t AS (
  SELECT truck_id, c.city, c.country FROM truck
  LEFT JOIN (SELECT DISTINCT city, country FROM country) c ON c.city = primary_city AND c.country = truck.country),
m AS (
  SELECT customer_id, c.city, c.country FROM customer_loyalty l
  LEFT JOIN (SELECT DISTINCT city, country FROM country) c ON c.city = l.city AND c.country = l.country),
o AS (SELECT order_id, order_total, city, country FROM (SELECT DISTINCT * FROM order_header) LEFT JOIN t USING (truck_id)),
c AS (
  SELECT city_id, city, country, TRY_CAST(trim(replace(city_population, ',', '')) AS BIGINT) AS inhabitants FROM country
  UNION ALL SELECT NULL, NULL, NULL, NULL),
counted AS (
  SELECT c.*,
    (SELECT count(DISTINCT truck_id) FROM t WHERE t.city IS NOT DISTINCT FROM c.city AND t.country IS NOT DISTINCT FROM c.country) AS trucks,
    (SELECT count(DISTINCT customer_id) FROM m WHERE m.city IS NOT DISTINCT FROM c.city AND m.country IS NOT DISTINCT FROM c.country) AS members,
    (SELECT count(DISTINCT order_id) FROM o WHERE o.city IS NOT DISTINCT FROM c.city AND o.country IS NOT DISTINCT FROM c.country) AS orders,
    (SELECT sum(order_total) FROM o WHERE o.city IS NOT DISTINCT FROM c.city AND o.country IS NOT DISTINCT FROM c.country) AS revenue
  FROM c)
SELECT *, 1000.0 * orders / nullif(inhabitants, 0) FROM counted
WHERE city_id IS NOT NULL OR trucks + members + orders > 0"""
