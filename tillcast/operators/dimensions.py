"""Sales against the store and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import strip_ws


def category_sales_rollup(panel: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Total sales and record count per category at each of the three levels.

    Categories come from the product catalogue (panel copies may be null).
    Sales are summed per product first, so the join with the catalogue and the
    level fan-out see one row per product, not per record.
    """
    per_product = panel.groupBy("product_id").agg(
        F.coalesce(F.sum("sale_amount"), F.lit(0.0)).alias("sales"), F.count(F.lit(1)).alias("n_rows")
    )
    levels = F.array(
        *[
            F.struct(F.lit(i + 1).alias("level"), F.col(c).alias("category_id"))
            for i, c in enumerate(("first_category_id", "second_category_id", "third_category_id"))
        ]
    )
    fanned = per_product.join(products.select("product_id", levels.alias("_lv")), "product_id").select(
        F.explode("_lv").alias("_c"), "sales", "n_rows"
    )
    rolled = fanned.groupBy(F.col("_c.level").alias("level"), F.col("_c.category_id").alias("category_id")).agg(
        F.sum("sales").alias("sales"), F.sum("n_rows").alias("n_rows")
    )
    names = categories.select("category_id", strip_ws(F.col("category_name")).alias("category_name"))
    return rolled.join(names, "category_id", "left").select(
        F.col("level").cast("int").alias("level"), "category_id", "category_name", "sales",
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def store_lifecycle_check(panel: DataFrame, stores: DataFrame) -> DataFrame:
    """Panel rows dated before their store opened or after it closed, with the reason."""
    dims = stores.select("store_id", "opened_on", "closed_on")
    joined = panel.select("store_id", "product_id", "dt", "sale_amount").join(dims, "store_id")
    issue = F.when(F.col("dt") < F.col("opened_on"), F.lit("before_open")).when(
        F.col("closed_on").isNotNull() & (F.col("dt") > F.col("closed_on")), F.lit("after_close")
    )
    return joined.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "store_id", "product_id", "dt", "sale_amount", "opened_on", "closed_on", "issue"
    )
