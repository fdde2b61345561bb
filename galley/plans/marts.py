"""Harmonized and analytics views over orders, trucks and loyalty members.

In ``harmonized_orders`` the order headers are joined to their loyalty members
and then to the order lines.  These joins shuffle, so the small tables (menu,
trucks, franchisees, locations) follow: Spark broadcasts them, and their texts
aren't shuffled with every line.  Every join keeps bag semantics: repeated rows
or keys multiply output rows, and null keys never match.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.catalog import RAW_TABLES, TRUCK_COLUMNS, read_table, table_path
from galley.warehouse import save_view

HARMONIZED_COLUMNS = (
    "order_id", "truck_id", "order_ts", "order_detail_id", "line_number", "truck_brand_name",
    "menu_type", "primary_city", "region", "country", "franchise_flag", "franchise_id",
    "franchisee_first_name", "franchisee_last_name", "location_id", "customer_id",
    "first_name", "last_name", "e_mail", "phone_number", "children_count", "gender",
    "marital_status", "menu_item_id", "menu_item_name", "quantity", "unit_price", "price",
    "order_amount", "order_tax_amount", "order_discount_amount", "order_total",
)
MEMBER_PROFILE = ("customer_id", "city", "country", "first_name", "last_name", "phone_number", "e_mail")
LOYALTY_COLUMNS = MEMBER_PROFILE + ("total_sales", "visited_location_ids_array")

ORDERS_VIEW, METRICS_VIEW = "orders_v", "customer_loyalty_metrics_v"
ORDER_VIEW_COMMENT = "Order Detail View"
LOYALTY_VIEW_COMMENT = "Customer Loyalty Member Metrics View"


def located_headers(order_header: DataFrame, locations: DataFrame) -> DataFrame:
    """Headers whose float ``location_id`` equals a location's integer id as a number.

    Fractional and null ids never match.  The comparison is made in floating
    point, which is exact for ids below 2**53.
    """
    loc = locations.select(F.col("location_id").alias("loc_id"), F.col("location").alias("loc_name"))
    return order_header.join(loc, order_header["location_id"] == loc["loc_id"].cast("double"))


def build_harmonized_orders(
    order_detail: DataFrame,
    order_header: DataFrame,
    truck: DataFrame,
    menu: DataFrame,
    franchise: DataFrame,
    locations: DataFrame,
    customer_loyalty: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """One row per order line with its order, truck, brand, franchisee, location and member.

    ``tasks`` sets how many tasks share the lines, dealt out by order (default: Spark decides).
    """
    header = order_header.select(
        "order_id", "truck_id", "order_ts", "location_id", "customer_id", "order_amount",
        "order_tax_amount", "order_discount_amount", "order_total",
    )
    trucks = truck.select(
        F.col("truck_id").alias("t_truck_id"), "primary_city", "region", "country",
        "franchise_flag", F.col("franchise_id").alias("t_franchise_id"),
    )
    franchisees = franchise.select(
        F.col("franchise_id").alias("f_franchise_id"),
        F.col("first_name").alias("franchisee_first_name"),
        F.col("last_name").alias("franchisee_last_name"),
    )
    loc = locations.select(F.col("location_id").alias("l_location_id"))
    items = menu.select(
        F.col("menu_item_id").alias("mi_menu_item_id"), "truck_brand_name", "menu_type", "menu_item_name",
    )
    members = customer_loyalty.select(
        F.col("customer_id").alias("m_customer_id"), "first_name", "last_name", "e_mail",
        "phone_number", "children_count", "gender", "marital_status",
    )
    # Most orders have no member.  The second condition says nothing new of those that have one, but
    # deals the others out by their order instead of sending them all to one task.
    member = members["m_customer_id"]
    same_member = (header["customer_id"] == member) & (F.coalesce(header["customer_id"], header["order_id"]) == member)
    headers = header.join(members, same_member, "left").drop("customer_id").withColumnRenamed("location_id", "h_location_id")
    lines = order_detail.select(
        F.col("order_id").alias("d_order_id"), "order_detail_id", "line_number", "menu_item_id",
        "quantity", "unit_price", "price",
    )
    if tasks is not None:
        lines, headers = lines.repartition(tasks, "d_order_id"), headers.repartition(tasks, "order_id")
    joined = (
        lines.join(headers, F.col("d_order_id") == F.col("order_id"))
        .join(items, F.col("menu_item_id") == F.col("mi_menu_item_id"))
        .join(trucks, F.col("truck_id") == F.col("t_truck_id"))
        .join(franchisees, F.col("t_franchise_id") == F.col("f_franchise_id"))
        .join(loc, F.col("h_location_id") == F.col("l_location_id").cast("double"))
    )
    renamed = {"franchise_id": "t_franchise_id", "location_id": "l_location_id", "customer_id": "m_customer_id"}
    return joined.select(*(F.col(renamed.get(c, c)).alias(c) for c in HARMONIZED_COLUMNS))


def build_analytics_orders(harmonized: DataFrame) -> DataFrame:
    """The harmonized order lines with the calendar date of ``order_ts`` in front."""
    return harmonized.select(F.to_date("order_ts").alias("date"), "*")


def build_loyalty_metrics(customer_loyalty: DataFrame, order_header: DataFrame) -> DataFrame:
    """Per member profile: total order sales and the set of visited location ids.

    Headers are aggregated per customer before the join, so a very frequent
    customer costs one partial row per task; the join then sees one row per
    customer.  Each member row contributes its customer's totals once, which
    keeps bag semantics (a repeated member row counts its orders again).
    """
    per_customer = (
        order_header.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("order_total").alias("_sales"),
            F.collect_set("location_id").alias("_locations"),
        )
        .withColumnRenamed("customer_id", "_customer_id")
    )
    members = customer_loyalty.select(*MEMBER_PROFILE)
    joined = members.join(per_customer, members["customer_id"] == per_customer["_customer_id"])
    return joined.groupBy(*MEMBER_PROFILE).agg(
        F.sum("_sales").cast("decimal(38,4)").alias("total_sales"),
        F.sort_array(F.any_value("_locations")).alias("visited_location_ids_array"),
    )


def build_truck_franchise_view(truck: DataFrame, franchise: DataFrame) -> DataFrame:
    """Every truck with its franchisee's names; trucks without a franchisee are absent."""
    owners = franchise.select(
        F.col("franchise_id").alias("f_franchise_id"),
        F.col("first_name").alias("franchisee_first_name"),
        F.col("last_name").alias("franchisee_last_name"),
    )
    joined = truck.join(owners, truck["franchise_id"] == owners["f_franchise_id"])
    return joined.select(*TRUCK_COLUMNS, "franchisee_first_name", "franchisee_last_name")


def makes_of_franchisee(view: DataFrame, first_name: str, last_name: str) -> DataFrame:
    """Truck ids and makes of every truck run by a franchisee of that exact name."""
    return view.where(
        (F.col("franchisee_first_name") == F.lit(first_name))
        & (F.col("franchisee_last_name") == F.lit(last_name))
    ).select("truck_id", "make")


def publish_view(spark: SparkSession, df: DataFrame, zone: str, name: str, comment: str | None = None) -> str:
    """Register ``df`` as the session view ``<zone>_<name>``, with an optional comment."""
    view = f"{zone}_{name}"
    source = f"{view}__source"
    df.createOrReplaceTempView(source)
    comment_sql = "" if comment is None else " COMMENT '" + comment.replace("'", "\\'") + "'"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view}{comment_sql} AS SELECT * FROM {source}")
    return view


# ---------------------------------------------------------------- jobs over a source folder

def _order_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    names = ("order_detail", "order_header", "truck", "menu", "franchise", "locations", "customer_loyalty")
    return {n: read_table(spark, source, n) for n in names}


def harmonized_orders(spark: SparkSession, source: str) -> DataFrame:
    """The order-line view, published as the session view ``harmonized_orders``."""
    df = build_harmonized_orders(**_order_tables(spark, source))
    publish_view(spark, df, "harmonized", "orders")
    return df


def _view_sources(source: str) -> dict[str, str]:
    """Each raw table as SQL that reads its files whenever a view is queried."""
    return {t: "parquet.`" + table_path(source, t).replace("`", "``") + "`" for t in RAW_TABLES}


def order_view_sql(source: str) -> str:
    """The order-line view as a query over the files of ``source``, equal to :func:`build_analytics_orders`."""
    columns = ", ".join(HARMONIZED_COLUMNS)
    return """
        WITH owned AS (
            SELECT truck_id, primary_city, region, truck.country, franchise_flag, franchise_id,
                   owner.first_name AS franchisee_first_name, owner.last_name AS franchisee_last_name
            FROM {truck} truck JOIN {franchise} owner USING (franchise_id)
        ), placed AS (
            SELECT head.* EXCEPT (location_id, customer_id), site.location_id
            , member.customer_id, first_name, last_name, e_mail, phone_number, children_count, gender, marital_status
            FROM {order_header} head
            JOIN {locations} site ON head.location_id = CAST(site.location_id AS DOUBLE)
            LEFT JOIN {customer_loyalty} member ON member.customer_id = head.customer_id
        ), sold AS (
            SELECT line.*, truck_brand_name, menu_type, menu_item_name
            FROM {order_detail} line JOIN {menu} item ON item.menu_item_id = line.menu_item_id
        )
        SELECT to_date(order_ts) AS date, {columns}
        FROM sold JOIN placed USING (order_id) JOIN owned USING (truck_id)
    """.format(columns=columns, **_view_sources(source))


def metrics_view_sql(source: str) -> str:
    """The members' metrics as a query over the files of ``source``, equal to :func:`build_loyalty_metrics`."""
    return """
        WITH spent AS (
            SELECT customer_id, sum(order_total) AS sales, sort_array(collect_set(location_id)) AS sites
            FROM {order_header} GROUP BY customer_id
        )
        SELECT {profile}, CAST(sum(sales) AS DECIMAL(38,4)) AS total_sales, any_value(sites) AS visited_location_ids_array
        FROM {customer_loyalty} JOIN spent USING (customer_id)
        GROUP BY {profile}
    """.format(profile=", ".join(MEMBER_PROFILE), **_view_sources(source))


def analytics_orders(spark: SparkSession, source: str) -> DataFrame:
    """The order-line view with the order date in front, kept in the catalog for analysts with its comment.

    The view reads the source files anew for each query, so new orders show at once.
    """
    save_view(spark, f"analytics.{ORDERS_VIEW}", order_view_sql(source), ORDER_VIEW_COMMENT)
    return spark.table(f"analytics.{ORDERS_VIEW}")


def loyalty_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Per member profile: total sales and visited locations, published in the harmonized zone."""
    df = build_loyalty_metrics(
        read_table(spark, source, "customer_loyalty"), read_table(spark, source, "order_header")
    )
    publish_view(spark, df, "harmonized", "loyalty_metrics")
    return df


def analytics_loyalty_metrics(spark: SparkSession, source: str) -> DataFrame:
    """The loyalty metrics unchanged, kept in the catalog for analysts with its comment; new orders show at once."""
    save_view(spark, f"analytics.{METRICS_VIEW}", metrics_view_sql(source), LOYALTY_VIEW_COMMENT)
    return spark.table(f"analytics.{METRICS_VIEW}")


def truck_franchise_view(spark: SparkSession, source: str) -> DataFrame:
    """Every truck with its franchisee's first and last name."""
    return build_truck_franchise_view(read_table(spark, source, "truck"), read_table(spark, source, "franchise"))


def franchisee_truck_makes(
    spark: SparkSession, source: str, first_name: str = "Wilel", last_name: str = "Ulgalha"
) -> DataFrame:
    """Truck ids and makes of the trucks run by a franchisee of the given exact name."""
    return makes_of_franchisee(truck_franchise_view(spark, source), first_name, last_name)
