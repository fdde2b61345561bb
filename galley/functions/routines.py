"""SQL functions over the menu's prices.

Temporary functions run as part of the query that calls them.  Arguments are
exact: a number that doesn't fit a parameter's type is an error, never rounded.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, ROUND_FLOOR, ROUND_HALF_UP, Context, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MENU_VIEW = "menu"
RATE_PLACES = 12
_EXACT = Context(prec=200)
_LARGEST = Decimal("9" * 34)


def register_menu_routines(spark: SparkSession, menu: DataFrame, view: str = MENU_VIEW) -> None:
    """Define ``menu_price_extreme``, ``menu_highest_price`` and ``menu_prices_between`` over ``menu``, exposed as ``view``.

    A bound of ``menu_prices_between`` that is null doesn't limit the prices.
    """
    menu.createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION menu_price_extreme(highest BOOLEAN, rate DECIMAL(20, {RATE_PLACES}))
        RETURNS DECIMAL(5, 2)
        RETURN rate * CAST(IF(highest, (SELECT max(sale_price_usd) FROM {view}), (SELECT min(sale_price_usd) FROM {view}))
                           AS DECIMAL(17, 4))""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION menu_highest_price() RETURNS DECIMAL(38, 4)
        RETURN SELECT max(sale_price_usd) FROM {view}""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION menu_prices_between(over DECIMAL(38, 4), under DECIMAL(38, 4))
        RETURNS TABLE (item STRING, price DECIMAL(38, 4))
        RETURN SELECT m.menu_item_name, m.sale_price_usd FROM {view} m
               WHERE m.sale_price_usd IS NOT NULL
                 AND (over IS NULL OR m.sale_price_usd > over) AND (under IS NULL OR m.sale_price_usd < under)""")


def _number(value, places: int, rounding: str | None = None) -> str:
    """``value`` as a decimal literal with at most ``places`` decimals; more are an error without ``rounding``."""
    if value is None:
        return "NULL"
    number = Decimal(str(value))
    if rounding:  # a bound beyond all prices may be as large as a price can be
        number = max(-_LARGEST, min(number, _LARGEST))
    rounded = number.quantize(Decimal(1).scaleb(-places), rounding, _EXACT)
    if rounding is None and rounded != number:
        raise ValueError(f"{value} has more than {places} decimals")
    return f"{rounded:f}BD"


def max_menu_price(spark: SparkSession) -> DataFrame:
    """One row: the highest menu sale price as DECIMAL(5,2)."""
    return spark.sql("SELECT menu_price_extreme(true, 1) AS max_price")


def min_menu_price(spark: SparkSession) -> DataFrame:
    """One row: the lowest menu sale price as DECIMAL(5,2)."""
    return spark.sql("SELECT menu_price_extreme(false, 1) AS min_price")


def max_menu_price_converted(spark: SparkSession, rate) -> DataFrame:
    """One row: ``rate`` times the highest menu price, as DECIMAL(5,2); a null rate gives null.

    SQL multiplies rates of up to twelve decimals exactly; a longer one is multiplied here.
    """
    if rate is not None and -Decimal(str(rate)).normalize(_EXACT).as_tuple().exponent > RATE_PLACES:
        price = spark.sql("SELECT menu_highest_price()").first()[0]
        product = None if price is None else _EXACT.multiply(Decimal(str(rate)), price).quantize(Decimal("0.01"), ROUND_HALF_UP, _EXACT)
        return spark.sql("SELECT CAST(:product AS DECIMAL(5, 2)) AS max_price_converted", {"product": None if product is None else str(product)})
    return spark.sql(f"SELECT menu_price_extreme(true, {_number(rate, RATE_PLACES)}) AS max_price_converted")


def _between(spark: SparkSession, over, under) -> DataFrame:
    # Prices have four decimals, so one lies above a bound if it lies above the bound rounded down.
    bounds = f"{_number(over, 4, ROUND_FLOOR)}, {_number(under, 4, ROUND_CEILING)}"
    return spark.sql(f"SELECT item, price FROM menu_prices_between({bounds})")


def prices_above(spark: SparkSession, price_floor) -> DataFrame:
    """Items priced strictly above ``price_floor``, dearest first; none for a null floor."""
    return _between(spark, price_floor, None).where(F.lit(price_floor is not None)).orderBy(F.desc("price"))


def prices_below(spark: SparkSession, price_ceiling) -> DataFrame:
    """Items priced strictly below ``price_ceiling``, dearest first; none for a null ceiling."""
    return _between(spark, None, price_ceiling).where(F.lit(price_ceiling is not None)).orderBy(F.desc("price"))


def prices_above_matching(spark: SparkSession, price_floor, word: str) -> DataFrame:
    """Items priced above ``price_floor`` whose name contains ``word``, case ignored in any alphabet."""
    # Lower and then upper case also joins letters that have several lower forms, or a longer upper one.
    name, part = (F.upper(F.lower(c)) for c in (F.col("item"), F.lit(word)))
    return prices_above(spark, price_floor).where(F.contains(name, part)).orderBy(F.desc("price"))
