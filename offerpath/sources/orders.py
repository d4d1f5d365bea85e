"""Convert an order-line table with the TPC-H schema to a transaction log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from offerpath.operators.transactions import PURCHASE_TYPE


def order_lines_as_log(lineitem_df: DataFrame) -> DataFrame:
    """Map each order to a transaction and each non-returned line item to a purchase."""
    is_returned = col("l_returnflag") == "R"
    return lineitem_df.select(
        col("l_orderkey").alias("transactid"),
        col("l_partkey").cast("string").alias("itemid"),
        when(is_returned, "return").otherwise(PURCHASE_TYPE).alias("transtype"),
        col("l_linenumber").alias("seq"),
    )


def list_prices_as_rewards(part_df: DataFrame) -> DataFrame:
    """Use each part's retail price as its reward."""
    return part_df.select(
        col("p_partkey").cast("string").alias("state"),
        col("p_retailprice").alias("reward"),
    )
