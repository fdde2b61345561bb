"""Reports over orders: sales by brand, city, franchisee, truck, item and location.

Aggregations are written so that Spark can combine partially before the
shuffle; hot keys (a busy truck, a best-selling item, a frequent member)
therefore cost one partial row per task.  Where a report only needs a
header attribute per line, it joins the narrow projection of the header
instead of the whole harmonized view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.catalog import read_table
from galley.functions.scalar import add_days
from galley.operators.partitions import tasks_for
from galley.plans import marts

QUANTITY_SUM = "decimal(15,0)"
MONEY = "decimal(38,4)"


def brand_sales_by_day(analytics_orders: DataFrame) -> DataFrame:
    """Per (date, brand): line revenue, distinct orders and quantity."""
    return analytics_orders.groupBy("date", "truck_brand_name").agg(
        F.sum("price").cast(MONEY).alias("line_revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast(QUANTITY_SUM).alias("quantity"),
    )


def brand_sales(tables: dict[str, DataFrame]) -> DataFrame:
    """Daily sales by brand over the order lines that the raw tables give.

    The task that joins an order's lines also keeps the order, to count it once per day and
    brand; so the number of tasks follows the number of lines.
    """
    harmonized = marts.build_harmonized_orders(**tables, tasks=tasks_for(tables["order_detail"]))
    return brand_sales_by_day(marts.build_analytics_orders(harmonized))


def city_revenue_by_month(order_header: DataFrame, truck: DataFrame) -> DataFrame:
    """Per (truck city, month): revenue and distinct orders, each distinct header row once."""
    headers = order_header.distinct()
    trucks = truck.select(F.col("truck_id").alias("t_truck_id"), "primary_city")
    joined = headers.join(trucks, headers["truck_id"] == trucks["t_truck_id"])
    return joined.groupBy(
        "primary_city", F.trunc("order_ts", "month").cast("date").alias("month")
    ).agg(
        F.sum("order_total").cast(MONEY).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def revenue_per_franchisee(harmonized: DataFrame) -> DataFrame:
    """Per franchise id: names, distinct trucks and line revenue."""
    return harmonized.groupBy("franchise_id").agg(
        F.any_value("franchisee_first_name").alias("franchisee_first_name"),
        F.any_value("franchisee_last_name").alias("franchisee_last_name"),
        F.count_distinct("truck_id").alias("trucks"),
        F.sum("price").cast(MONEY).alias("line_revenue"),
    )


def best_members(loyalty: DataFrame, k: int) -> DataFrame:
    """The ``k`` member profiles with the greatest total sales (a top-k report)."""
    return (
        loyalty.orderBy(
            F.col("total_sales").desc_nulls_last(),
            F.col("customer_id").asc_nulls_last(),
            F.col("phone_number").asc_nulls_last(),
            F.col("e_mail").asc_nulls_last(),
        )
        .limit(int(k))
        .select(
            "customer_id", "first_name", "last_name", "total_sales",
            F.size("visited_location_ids_array").cast("int").alias("visits"),
        )
    )


def member_reach(order_header: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location: distinct members who ordered there and distinct orders."""
    located = marts.located_headers(order_header, locations)
    return located.groupBy(F.col("loc_id").alias("location_id")).agg(
        F.any_value("loc_name").alias("location"),
        F.count_distinct("customer_id").alias("members"),
        F.count_distinct("order_id").alias("orders"),
    )


def approx_member_reach(order_header: DataFrame, locations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per location: HyperLogLog++ estimate of distinct members (relative error ``rsd``)."""
    located = marts.located_headers(order_header, locations)
    return located.groupBy(F.col("loc_id").alias("location_id")).agg(
        F.any_value("loc_name").alias("location"),
        F.approx_count_distinct("customer_id", rsd).alias("members_estimate"),
    )


def approx_median_total(order_header: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per truck: approximate median order total (rank error about 1/accuracy) and exact count."""
    return order_header.groupBy("truck_id").agg(
        F.percentile_approx("order_total", 0.5, accuracy).cast(MONEY).alias("median_total"),
        F.count("order_total").alias("orders"),
    )


def sales_by_truck_and_item(order_detail: DataFrame, order_header: DataFrame) -> DataFrame:
    """Per (truck, item): joined line count, quantity and revenue."""
    lines = order_detail.select(
        F.col("order_id").alias("d_order_id"), "menu_item_id", "quantity", "price"
    )
    headers = order_header.select("order_id", "truck_id")
    joined = lines.join(headers, lines["d_order_id"] == headers["order_id"])
    return joined.groupBy("truck_id", "menu_item_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast(QUANTITY_SUM).alias("total_quantity"),
        F.sum("price").cast(MONEY).alias("revenue"),
    )


def time_span(order_header: DataFrame) -> DataFrame:
    """Earliest and latest order time and the number of header rows."""
    return order_header.agg(
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.count(F.lit(1)).alias("order_rows"),
    )


def purge_cutoff(order_header: DataFrame, days: int) -> DataFrame:
    """Newest order time, the cutoff ``days`` whole days before it, and the latest order before it.

    The newest time is a scalar subquery, so both steps run on the cluster and
    no value passes through the Spark driver.
    """
    newest = order_header.select(F.max("order_ts")).scalar()
    cutoff = add_days(newest, -int(days))
    return order_header.agg(
        F.max(F.when(F.col("order_ts") < cutoff, F.col("order_ts"))).alias("latest_before")
    ).select(
        newest.alias("max_ts"), cutoff.alias("cutoff_ts"), "latest_before"
    )


def newest_file_loads(copy_log: DataFrame, k: int) -> DataFrame:
    """The ``k`` most recent file loads, newest first (ties: smaller file name)."""
    return copy_log.orderBy(
        F.col("loaded_at").desc_nulls_last(), F.col("file_name").asc_nulls_last()
    ).limit(int(k)).select("file_name", "error_count", "status", "loaded_at")


def revenue_by_channel(order_header: DataFrame) -> DataFrame:
    """Per order channel (case and outer blanks folded) and month: revenue and distinct orders.

    Channels arrive as 'Kiosk', 'kiosk ' or 'APP'; folding them to one
    spelling keeps one row per real channel.  Each distinct header row counts
    once, as in the city report.
    """
    headers = order_header.distinct()
    channel = F.upper(F.trim(F.col("order_channel")))
    return headers.groupBy(
        channel.alias("channel"), F.trunc("order_ts", "month").cast("date").alias("month")
    ).agg(
        F.sum("order_total").cast(MONEY).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def refunds_per_truck(order_detail: DataFrame, order_header: DataFrame) -> DataFrame:
    """Per truck: refund lines (negative quantity), refunded units and refunded amount."""
    refunds = order_detail.where(F.col("quantity") < 0).select(
        F.col("order_id").alias("d_order_id"), "quantity", "price"
    )
    headers = order_header.select("order_id", "truck_id")
    joined = refunds.join(headers, refunds["d_order_id"] == headers["order_id"])
    return joined.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("refund_lines"),
        F.sum(F.abs("quantity")).cast(QUANTITY_SUM).alias("refunded_units"),
        F.sum(F.abs("price")).cast(MONEY).alias("refunded_amount"),
    )


def total_mismatches(order_header: DataFrame) -> DataFrame:
    """Per truck and month: orders whose total differs from their amount, and the summed difference.

    Each distinct header row counts once; rows with either amount missing are
    not compared.
    """
    headers = order_header.distinct()
    differs = F.col("order_total").isNotNull() & F.col("order_amount").isNotNull() & (
        F.col("order_total") != F.col("order_amount")
    )
    return (
        headers.where(differs)
        .groupBy("truck_id", F.trunc("order_ts", "month").cast("date").alias("month"))
        .agg(
            F.count_distinct("order_id").alias("mismatched_orders"),
            F.sum(F.col("order_total") - F.col("order_amount")).cast(MONEY).alias("difference"),
        )
    )


HEADER_COLUMNS = (
    "truck_id", "location_id", "customer_id", "discount_id", "shift_id", "shift_start_time",
    "shift_end_time", "order_channel", "order_ts", "served_ts", "order_currency", "order_amount",
    "order_tax_amount", "order_discount_amount", "order_total",
)


def corrected_order_ids(order_header: DataFrame) -> DataFrame:
    """Order ids that appear with more than one distinct header row, and the columns that differ.

    Per column, versions differ when their smallest and largest values differ
    or when some but not all of them are null; both checks are partial
    aggregates, so even an order id repeated very often costs one row per task.
    """
    headers = order_header.distinct().where(F.col("order_id").isNotNull())
    checks = []
    for c in HEADER_COLUMNS:
        present = F.count(c)
        checks.append(
            F.when(
                (F.min(c) != F.max(c)) | ((present > 0) & (present < F.count(F.lit(1)))), F.lit(c)
            )
        )
    grouped = headers.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.array_compact(F.array(*checks)).alias("differing_columns"),
    )
    return grouped.where(F.col("versions") > 1)


# ---------------------------------------------------------------- jobs over a source folder

def order_total_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Per truck and month: orders whose total differs from their amount, and the summed difference."""
    return total_mismatches(read_table(spark, source, "order_header"))


def corrected_orders(spark: SparkSession, source: str) -> DataFrame:
    """Order ids sent again with a different header row, with the columns that changed."""
    return corrected_order_ids(read_table(spark, source, "order_header"))


def channel_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Revenue and distinct orders per order channel (spellings folded) and month."""
    return revenue_by_channel(read_table(spark, source, "order_header"))


def refunds_by_truck(spark: SparkSession, source: str) -> DataFrame:
    """Refund lines, refunded units and refunded amount per truck."""
    return refunds_per_truck(read_table(spark, source, "order_detail"), read_table(spark, source, "order_header"))


def daily_brand_sales(spark: SparkSession, source: str) -> DataFrame:
    """Daily line revenue, distinct orders and quantity per truck brand over the analytics order lines."""
    return brand_sales(marts._order_tables(spark, source))


def monthly_city_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Monthly order revenue and distinct orders per truck city, each distinct header row once."""
    return city_revenue_by_month(read_table(spark, source, "order_header"), read_table(spark, source, "truck"))


def franchisee_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Line revenue and distinct trucks per franchisee over the order-line view."""
    return revenue_per_franchisee(marts.build_harmonized_orders(**marts._order_tables(spark, source)))


def top_loyalty_members(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ``k`` member profiles with the highest total sales, with their visit counts."""
    loyalty = marts.build_loyalty_metrics(
        read_table(spark, source, "customer_loyalty"), read_table(spark, source, "order_header")
    )
    return best_members(loyalty, k)


def location_member_reach(spark: SparkSession, source: str) -> DataFrame:
    """Per location: distinct loyalty members who ordered there and distinct orders."""
    return member_reach(read_table(spark, source, "order_header"), read_table(spark, source, "locations"))


def approx_location_member_reach(spark: SparkSession, source: str) -> DataFrame:
    """Per location: approximate distinct loyalty members (HyperLogLog++)."""
    return approx_member_reach(read_table(spark, source, "order_header"), read_table(spark, source, "locations"))


def approx_median_order_total(spark: SparkSession, source: str) -> DataFrame:
    """Per truck: approximate median order total and exact count of totals."""
    return approx_median_total(read_table(spark, source, "order_header"))


def item_sales_by_truck(spark: SparkSession, source: str) -> DataFrame:
    """Per truck and menu item: joined line count, quantity and revenue."""
    return sales_by_truck_and_item(read_table(spark, source, "order_detail"), read_table(spark, source, "order_header"))


def order_time_span(spark: SparkSession, source: str) -> DataFrame:
    """Earliest and latest order time and the number of header rows."""
    return time_span(read_table(spark, source, "order_header"))


def latest_order_before_cutoff(spark: SparkSession, source: str, days: int = 180) -> DataFrame:
    """The newest order time, the purge cutoff ``days`` before it, and the latest order before the cutoff."""
    return purge_cutoff(read_table(spark, source, "order_header"), days)


def newest_loads(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ``k`` most recent file loads of the load log, newest first."""
    return newest_file_loads(read_table(spark, source, "copy_log"), k)


# ---------------------------------------------------------------- SQL stating each result (DuckDB dialect)

MONTHLY_CITY_REVENUE_SQL = """
SELECT t.primary_city, CAST(date_trunc('month', h.order_ts) AS DATE) AS month,
       sum(h.order_total) AS revenue, count(DISTINCT h.order_id) AS orders
FROM (SELECT DISTINCT * FROM order_header) h JOIN truck t ON h.truck_id = t.truck_id
GROUP BY 1, 2"""

TOP_LOYALTY_MEMBERS_SQL = """
WITH orders AS (
    SELECT customer_id, sum(order_total) AS sales, count(DISTINCT location_id) AS sites FROM order_header GROUP BY ALL
), profiles AS (
    SELECT customer_id, first_name, last_name, phone_number, e_mail, count(*) AS copies
    FROM customer_loyalty GROUP BY customer_id, first_name, last_name, city, country, phone_number, e_mail
)
SELECT customer_id, first_name, last_name, copies * sales AS total_sales, CAST(sites AS INTEGER) AS visits
FROM profiles JOIN orders USING (customer_id)
ORDER BY total_sales DESC NULLS LAST, customer_id, phone_number NULLS LAST, e_mail NULLS LAST LIMIT 10"""

LOCATION_MEMBER_REACH_SQL = """
SELECT l.location_id, min(l.location) AS location, count(DISTINCT h.customer_id) AS members,
       count(DISTINCT h.order_id) AS orders
FROM order_header h JOIN locations l ON h.location_id = l.location_id
GROUP BY l.location_id"""

ITEM_SALES_BY_TRUCK_SQL = """
SELECT h.truck_id, d.menu_item_id, count(*) AS line_count, sum(d.quantity) AS total_quantity,
       sum(d.price) AS revenue
FROM order_detail d JOIN order_header h ON d.order_id = h.order_id
GROUP BY 1, 2"""

ORDER_TIME_SPAN_SQL = """
SELECT min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts, count(*) AS order_rows
FROM order_header"""

LATEST_ORDER_BEFORE_CUTOFF_SQL = """
WITH m AS (SELECT max(order_ts) AS max_ts FROM order_header)
SELECT m.max_ts, m.max_ts - INTERVAL 180 DAY AS cutoff_ts,
       (SELECT max(order_ts) FROM order_header WHERE order_ts < m.max_ts - INTERVAL 180 DAY)
         AS latest_before
FROM m"""

NEWEST_LOADS_SQL = """
SELECT file_name, error_count, status, loaded_at FROM copy_log
ORDER BY loaded_at DESC, file_name ASC LIMIT 10"""

CHANNEL_REVENUE_SQL = """
SELECT upper(trim(order_channel)) AS channel, CAST(date_trunc('month', order_ts) AS DATE) AS month,
       sum(order_total) AS revenue, count(DISTINCT order_id) AS orders
FROM (SELECT DISTINCT * FROM order_header)
GROUP BY 1, 2"""

REFUNDS_BY_TRUCK_SQL = """
SELECT h.truck_id, count(*) AS refund_lines, sum(abs(d.quantity)) AS refunded_units,
       sum(abs(d.price)) AS refunded_amount
FROM order_detail d JOIN order_header h ON d.order_id = h.order_id
WHERE d.quantity < 0
GROUP BY 1"""

ORDER_TOTAL_MISMATCHES_SQL = """
SELECT truck_id, CAST(date_trunc('month', order_ts) AS DATE) AS month,
       count(DISTINCT order_id) AS mismatched_orders, sum(order_total - order_amount) AS difference
FROM (SELECT DISTINCT * FROM order_header)
WHERE order_total IS NOT NULL AND order_amount IS NOT NULL AND order_total <> order_amount
GROUP BY 1, 2"""

CORRECTED_ORDERS_SQL = (
    "SELECT order_id, count(*) AS versions, list_filter(["
    + ", ".join(
        f"CASE WHEN min({c}) <> max({c}) OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
        for c in HEADER_COLUMNS
    )
    + "], lambda x: x IS NOT NULL) AS differing_columns "
    "FROM (SELECT DISTINCT * FROM order_header) WHERE order_id IS NOT NULL "
    "GROUP BY order_id HAVING count(*) > 1"
)
