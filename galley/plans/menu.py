"""Menu queries: prices, profits, functions over prices, and the health documents.

The menu is a fixed-size dimension, but every query here is written as it
would be for a large table: filters and projections reach the Parquet scan,
aggregations are partial-then-final, and no rows pass through the Spark driver.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.catalog import read_table
from galley.functions import routines
from galley.functions import variant as V
from galley.functions.scalar import MONEY, money, round_half_away, winsorize
from galley.operators.aggregates import exact_median
from galley.warehouse import new_run_root

MENU_COLUMNS = (
    "menu_id", "menu_type_id", "menu_type", "truck_brand_name", "menu_item_id",
    "menu_item_name", "item_category", "item_subcategory", "cost_of_goods_usd",
    "sale_price_usd", "menu_item_health_metrics_obj",
)
DOC = "menu_item_health_metrics_obj"


# ---------------------------------------------------------------- DataFrame level

def items_of_brand(menu: DataFrame, brand: str) -> DataFrame:
    """Names of the menu rows of one truck brand (exact match, repeats kept)."""
    return menu.where(F.col("truck_brand_name") == F.lit(brand)).select("menu_item_name")


def whole_dollar_profit(menu: DataFrame, brand: str, item: str) -> DataFrame:
    """Profit of one item of one brand, rounded to whole dollars half away from zero."""
    profit = round_half_away(F.col("sale_price_usd") - F.col("cost_of_goods_usd"), 0)
    return menu.where(
        (F.col("truck_brand_name") == F.lit(brand)) & (F.col("menu_item_name") == F.lit(item))
    ).select("menu_item_name", profit.cast("decimal(38,0)").alias("profit"))


def count_in_category(menu: DataFrame, category: str, subcategory: str) -> DataFrame:
    """Number of menu rows in one category and subcategory; 0 when none."""
    return menu.where(
        (F.col("item_category") == F.lit(category))
        & (F.col("item_subcategory") == F.lit(subcategory))
    ).agg(F.count(F.lit(1)).alias("item_count"))


def max_price_per_subcategory(menu: DataFrame) -> DataFrame:
    """Highest sale price per subcategory, dearest first (nulls last)."""
    return (
        menu.groupBy("item_subcategory")
        .agg(F.max("sale_price_usd").alias("max_sales_price"))
        .orderBy(F.col("max_sales_price").desc_nulls_last(), F.col("item_subcategory").asc_nulls_last())
    )


def median_profit_per_item(menu: DataFrame) -> DataFrame:
    """Exact median of price minus cost (rounded to 4 places first) per item name."""
    profits = menu.select(
        "menu_item_name",
        F.round(F.col("sale_price_usd") - F.col("cost_of_goods_usd"), 4).cast(MONEY).alias("profit"),
    )
    return exact_median(profits, "menu_item_name", "profit", "profit_usd", scale=5).orderBy(
        F.col("profit_usd").desc_nulls_last(), F.col("menu_item_name").asc_nulls_last()
    )


_INTEGER_TEXT = re.compile(r"^[+-]?[0-9]+$")


def rows_with_id_text(menu: DataFrame, id_text: str) -> DataFrame:
    """Menu rows whose integer ``menu_id`` equals the integer written in ``id_text``.

    The text is parsed as an exact integer (outer blanks ignored), never through
    floating point; text that is not an integer selects nothing.
    """
    text = (id_text or "").strip()
    if not _INTEGER_TEXT.match(text) or not (-(2**63) <= int(text) < 2**63):
        return menu.where(F.lit(False))
    return menu.where(F.col("menu_id") == F.lit(int(text)).cast("bigint"))


def clamp_prices(menu: DataFrame, up_bound, low_bound) -> DataFrame:
    """Every menu price clamped to fixed bounds, upper bound tested first."""
    return menu.select(
        "menu_id",
        "sale_price_usd",
        winsorize(F.col("sale_price_usd"), money(up_bound), money(low_bound))
        .cast(MONEY)
        .alias("binned_price"),
    )


def health_documents(menu: DataFrame) -> DataFrame:
    """Each menu row's health document as a variant (invalid JSON fails the query)."""
    return menu.select("menu_id", "menu_item_name", V.parse_document(F.col(DOC)).alias("health_metrics"))


def wrapped_costs(menu: DataFrame) -> DataFrame:
    """Each menu row's cost of goods wrapped as a semi-structured decimal."""
    return menu.select(V.wrap_decimal(F.col("cost_of_goods_usd")).alias("cost_of_goods_variant"))


def document_and_cost_types(menu: DataFrame) -> DataFrame:
    """Distinct top-level types of the health documents and of the wrapped costs."""
    docs = menu.select(
        F.lit("health_metrics").alias("source"),
        V.json_type_name(F.col(DOC)).alias("type_name"),
    )
    costs = menu.select(
        F.lit("cost_of_goods").alias("source"),
        F.when(F.col("cost_of_goods_usd").isNotNull(), "DECIMAL").alias("type_name"),
    )
    return docs.unionByName(costs).distinct()


def doubled_costs(test_menu: DataFrame) -> DataFrame:
    """Each wrapped cost read back as a decimal, and doubled exactly."""
    cost = V.unwrap_decimal(F.col("cost_of_goods_variant"))
    return test_menu.select(
        cost.alias("cost_of_goods"), (cost * F.lit(2)).cast(MONEY).alias("doubled")
    )


def document_item_ids(menu: DataFrame) -> DataFrame:
    """The ``menu_item_id`` key at the top of each health document, as an integer."""
    doc = V.try_parse_document(F.col(DOC))
    return menu.select("menu_id", V.get_integer(doc, "$.menu_item_id").alias("doc_menu_item_id"))


def ingredient_lists(menu: DataFrame) -> DataFrame:
    """The ingredient list of the first health-metrics entry of each menu row."""
    doc = V.try_parse_document(F.col(DOC))
    return menu.select("menu_id", V.get_string_array(doc, V.HEALTH_INGREDIENTS_PATH).alias("ingredients"))


def first_ingredient(menu: DataFrame, item: str) -> DataFrame:
    """First listed ingredient of the menu rows named ``item``."""
    doc = V.try_parse_document(F.col(DOC))
    return menu.where(F.col("menu_item_name") == F.lit(item)).select(
        "menu_id", V.get_string(doc, V.HEALTH_INGREDIENTS_PATH + "[0]").alias("first_ingredient")
    )


def ingredient_usage(menu: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Per ingredient: menu rows listing it and order lines that sold such an item.

    Order lines are first counted per item with a partial aggregation (a hot
    item costs one row per task, not one per line); the per-item counts then
    join the (ingredient, item) pairs, which come from the fixed-size menu.
    """
    doc = V.try_parse_document(F.col(DOC))
    listed = menu.select(
        "menu_item_id",
        F.explode(F.array_distinct(V.get_string_array(doc, V.HEALTH_INGREDIENTS_PATH))).alias("ingredient"),
    ).where(F.col("ingredient").isNotNull())
    per_ingredient = listed.groupBy("ingredient").agg(F.count(F.lit(1)).alias("menu_items"))
    pairs = listed.select("ingredient", "menu_item_id").distinct()
    lines_per_item = (
        order_detail.where(F.col("menu_item_id").isNotNull())
        .groupBy("menu_item_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    sold = (
        pairs.join(lines_per_item, "menu_item_id")
        .groupBy("ingredient")
        .agg(F.sum("lines").alias("lines_sold"))
    )
    return per_ingredient.join(sold, "ingredient", "left").select(
        "ingredient",
        "menu_items",
        F.coalesce(F.col("lines_sold"), F.lit(0)).cast("bigint").alias("lines_sold"),
    )


# ---------------------------------------------------------------- jobs over a source folder

def brand_menu_items(spark: SparkSession, source: str, brand: str = "Polar Spoon") -> DataFrame:
    """Names of the menu items sold by one truck brand (exact match)."""
    return items_of_brand(read_table(spark, source, "menu"), brand)


def item_profit(
    spark: SparkSession, source: str, brand: str = "The Cheesy Ladle", item: str = "Mango Sticky Rice"
) -> DataFrame:
    """Whole-dollar profit of one named item of one brand."""
    return whole_dollar_profit(read_table(spark, source, "menu"), brand, item)


def category_item_count(
    spark: SparkSession, source: str, category: str = "Snack", subcategory: str = "Warm Option"
) -> DataFrame:
    """Number of menu rows in one category and subcategory."""
    return count_in_category(read_table(spark, source, "menu"), category, subcategory)


def max_price_by_subcategory(spark: SparkSession, source: str) -> DataFrame:
    """Highest sale price per item subcategory, dearest first."""
    return max_price_per_subcategory(read_table(spark, source, "menu"))


def median_profit_by_item(spark: SparkSession, source: str) -> DataFrame:
    """Exact median profit per menu item name, highest first."""
    return median_profit_per_item(read_table(spark, source, "menu"))


def menu_by_id_text(spark: SparkSession, source: str, id_text: str = "10007") -> DataFrame:
    """Menu rows whose integer id equals the id written in ``id_text``."""
    return rows_with_id_text(read_table(spark, source, "menu"), id_text)


def menu_sample_rows(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Any ``n`` menu rows (a preview: the limit is the feature)."""
    return read_table(spark, source, "menu").limit(int(n))


def udf_max_price(spark: SparkSession, source: str) -> DataFrame:
    """The highest menu price, through the SQL scalar function ``max_menu_price()``."""
    routines.register_menu_routines(spark, read_table(spark, source, "menu"))
    return routines.max_menu_price(spark)


def udf_min_price(spark: SparkSession, source: str) -> DataFrame:
    """The lowest menu price, through the SQL scalar function ``min_menu_price()``."""
    routines.register_menu_routines(spark, read_table(spark, source, "menu"))
    return routines.min_menu_price(spark)


def udf_max_price_converted(spark: SparkSession, source: str, rate="1.35") -> DataFrame:
    """The highest menu price times a currency rate, through ``max_menu_price_converted(rate)``."""
    routines.register_menu_routines(spark, read_table(spark, source, "menu"))
    return routines.max_menu_price_converted(spark, rate)


def udf_winsorize(spark: SparkSession, source: str, up_bound="11.0", low_bound="4.0") -> DataFrame:
    """Every menu price clamped to fixed bounds (upper bound given and tested first)."""
    return clamp_prices(read_table(spark, source, "menu"), up_bound, low_bound)


def udtf_prices_above(spark: SparkSession, source: str, price_floor=15) -> DataFrame:
    """Items priced strictly above a floor, through the SQL table function ``menu_prices_above``."""
    routines.register_menu_routines(spark, read_table(spark, source, "menu"))
    return routines.prices_above(spark, price_floor)


def udtf_prices_below(spark: SparkSession, source: str, price_ceiling=3) -> DataFrame:
    """Items priced strictly below a ceiling, through the SQL table function ``menu_prices_below``."""
    routines.register_menu_routines(spark, read_table(spark, source, "menu"))
    return routines.prices_below(spark, price_ceiling)


def udtf_filtered(spark: SparkSession, source: str, price_floor=15, word: str = "chicken") -> DataFrame:
    """Items above a price floor whose name contains a word, case ignored."""
    routines.register_menu_routines(spark, read_table(spark, source, "menu"))
    return routines.prices_above_matching(spark, price_floor, word)


def variant_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Each menu row's health document parsed as a variant and returned whole."""
    return health_documents(read_table(spark, source, "menu"))


def variant_typeof(spark: SparkSession, source: str) -> DataFrame:
    """Distinct top-level types of the health documents and of the wrapped costs."""
    return document_and_cost_types(read_table(spark, source, "menu"))


def create_table_as(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Store each menu row's cost as a semi-structured decimal in table ``test_menu``."""
    target = target or os.path.join(new_run_root(spark, "ctas"), "test_menu")
    wrapped_costs(read_table(spark, source, "menu")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def variant_arithmetic(spark: SparkSession, source: str) -> DataFrame:
    """Each wrapped cost of ``test_menu`` read back as a decimal, and doubled."""
    return doubled_costs(create_table_as(spark, source))


def variant_get_key(spark: SparkSession, source: str) -> DataFrame:
    """The ``menu_item_id`` key at the top of each health document, as an integer."""
    return document_item_ids(read_table(spark, source, "menu"))


def variant_get_path(spark: SparkSession, source: str) -> DataFrame:
    """The ingredient list of each menu row's first health-metrics entry."""
    return ingredient_lists(read_table(spark, source, "menu"))


def variant_array_element(spark: SparkSession, source: str, item: str = "Mango Sticky Rice") -> DataFrame:
    """The first listed ingredient of the menu rows named ``item``."""
    return first_ingredient(read_table(spark, source, "menu"), item)


def items_by_ingredient(spark: SparkSession, source: str) -> DataFrame:
    """Per ingredient: menu rows listing it and order lines that sold such an item."""
    return ingredient_usage(read_table(spark, source, "menu"), read_table(spark, source, "order_detail"))


# ---------------------------------------------------------------- SQL stating each result (DuckDB dialect)
# Each statement states, over the raw tables registered as views under their
# names, what the query of the same name returns with its default parameters.

BRAND_MENU_ITEMS_SQL = "SELECT menu_item_name FROM menu WHERE truck_brand_name = 'Polar Spoon'"

ITEM_PROFIT_SQL = """
SELECT menu_item_name, CAST(round(sale_price_usd - cost_of_goods_usd, 0) AS DECIMAL(38,0)) AS profit
FROM menu WHERE truck_brand_name = 'The Cheesy Ladle' AND menu_item_name = 'Mango Sticky Rice'"""

CATEGORY_ITEM_COUNT_SQL = """
SELECT count(*) AS item_count FROM menu
WHERE item_category = 'Snack' AND item_subcategory = 'Warm Option'"""

MAX_PRICE_BY_SUBCATEGORY_SQL = """
SELECT item_subcategory, max(sale_price_usd) AS max_sales_price FROM menu GROUP BY item_subcategory"""

MEDIAN_PROFIT_BY_ITEM_SQL = """
WITH p AS (
  SELECT menu_item_name, round(sale_price_usd - cost_of_goods_usd, 4) AS profit FROM menu),
r AS (
  SELECT menu_item_name, profit,
         row_number() OVER (PARTITION BY menu_item_name ORDER BY profit) AS rn,
         count(*) OVER (PARTITION BY menu_item_name) AS n
  FROM p WHERE profit IS NOT NULL),
m AS (
  SELECT menu_item_name, CAST((min(profit) + max(profit)) * 0.5 AS DECIMAL(38,5)) AS profit_usd
  FROM r WHERE rn IN ((n + 1) // 2, n // 2 + 1) GROUP BY menu_item_name)
SELECT g.menu_item_name, m.profit_usd
FROM (SELECT DISTINCT menu_item_name FROM menu) g
LEFT JOIN m ON g.menu_item_name IS NOT DISTINCT FROM m.menu_item_name"""

MENU_BY_ID_TEXT_SQL = "SELECT * FROM menu WHERE menu_id = 10007"

UDF_MAX_PRICE_SQL = "SELECT CAST(round(max(sale_price_usd), 2) AS DECIMAL(5,2)) AS max_price FROM menu"

UDF_MIN_PRICE_SQL = "SELECT CAST(round(min(sale_price_usd), 2) AS DECIMAL(5,2)) AS min_price FROM menu"

UDF_MAX_PRICE_CONVERTED_SQL = """
SELECT CAST(round(1.35 * max(sale_price_usd), 2) AS DECIMAL(5,2)) AS max_price_converted FROM menu"""

UDF_WINSORIZE_SQL = """
SELECT menu_id, sale_price_usd,
       CAST(CASE WHEN sale_price_usd > 11.0 THEN 11.0
                 WHEN sale_price_usd < 4.0 THEN 4.0
                 ELSE sale_price_usd END AS DECIMAL(38,4)) AS binned_price
FROM menu"""

UDTF_PRICES_ABOVE_SQL = """
SELECT menu_item_name AS item, sale_price_usd AS price FROM menu WHERE sale_price_usd > 15"""

UDTF_PRICES_BELOW_SQL = """
SELECT menu_item_name AS item, sale_price_usd AS price FROM menu WHERE sale_price_usd < 3"""

UDTF_FILTERED_SQL = """
SELECT menu_item_name AS item, sale_price_usd AS price FROM menu
WHERE sale_price_usd > 15 AND contains(lower(menu_item_name), 'chicken')"""

VARIANT_ARITHMETIC_SQL = """
SELECT cost_of_goods_usd AS cost_of_goods, CAST(cost_of_goods_usd * 2 AS DECIMAL(38,4)) AS doubled FROM menu"""

VARIANT_GET_KEY_SQL = """
SELECT menu_id,
       CASE WHEN json_type(j) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(j AS VARCHAR) AS BIGINT)
            WHEN json_type(j) = 'VARCHAR' AND regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT)
       END AS doc_menu_item_id
FROM (SELECT menu_id,
             json_extract(menu_item_health_metrics_obj, '$.menu_item_id') AS j,
             json_extract_string(menu_item_health_metrics_obj, '$.menu_item_id') AS t
      FROM menu)"""

VARIANT_ARRAY_ELEMENT_SQL = """
SELECT menu_id,
       json_extract_string(menu_item_health_metrics_obj, '$.menu_item_health_metrics[0].ingredients[0]')
         AS first_ingredient
FROM menu WHERE menu_item_name = 'Mango Sticky Rice'"""

ITEMS_BY_INGREDIENT_SQL = """
WITH listed AS (
  SELECT DISTINCT menu_id, menu_item_id, unnest(ing) AS ingredient
  FROM (SELECT menu_id, menu_item_id,
               CASE WHEN json_type(menu_item_health_metrics_obj, '$.menu_item_health_metrics[0].ingredients') = 'ARRAY'
                    THEN CAST(json_extract(menu_item_health_metrics_obj, '$.menu_item_health_metrics[0].ingredients') AS VARCHAR[])
               END AS ing
        FROM menu)),
items AS (SELECT ingredient, count(*) AS menu_items FROM listed WHERE ingredient IS NOT NULL GROUP BY ingredient),
pairs AS (SELECT DISTINCT ingredient, menu_item_id FROM listed WHERE ingredient IS NOT NULL),
sold AS (SELECT p.ingredient, count(*) AS lines_sold FROM pairs p JOIN order_detail d ON d.menu_item_id = p.menu_item_id GROUP BY p.ingredient)
SELECT i.ingredient, i.menu_items, coalesce(s.lines_sold, 0) AS lines_sold
FROM items i LEFT JOIN sold s ON i.ingredient = s.ingredient"""
