"""Jobs on the demand behind the recorded sales."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import demand
from tillcast.plans.common import clean_panel
from tillcast.session import cut_lineage
from tillcast.sources.tables import read_table


def uncensored_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of every panel row plus those missed while the product was out of stock."""
    return demand.uncensored_demand(clean_panel(spark, tables_dir, ("hours_sale", "hours_stock_status"), by_series=True))


def discount_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly sales respond to price cuts in each product category."""
    return demand.discount_elasticity(clean_panel(spark, tables_dir, ("discount",), by_series=True),
                                      read_table(spark, tables_dir, "products"))


def stockout_substitution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which similar products sell more in a store while a product is out of stock."""
    return demand.stockout_substitution(clean_panel(spark, tables_dir, ("hours_sale", "hours_stock_status")),
                                        read_table(spark, tables_dir, "products"))


def demand_forecast(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Demand of each series over the next 14 days, and as it would have been forecast 14 days ago, to be checked."""
    panel = cut_lineage(clean_panel(spark, tables_dir, ("hours_sale", "hours_stock_status"), by_series=True))
    last = panel.agg(F.max("dt")).first()[0] or date.min + timedelta(days=60)  # an empty panel has no series to forecast
    return demand.demand_forecast(panel, last - timedelta(days=days), days).unionByName(demand.demand_forecast(panel, last, days))
