"""What the shop sells over time and together: revenue per calendar period,
each product's share of all revenue, and products bought in the same order.

Revenue follows the rules of the shop jobs: billed prices, every status, exact
repeated rows counted once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.functions.dates import strict_date
from grainline.functions.money import line_amount, money, money_sum
from grainline.operators.dedup import distinct_rows
from grainline.operators.numbering import number_rows
from grainline.plans.shop import lines_per_order, order_heads
from grainline.plans.sqltext import MONEY as SQL_MONEY
from grainline.plans.sqltext import date_sql
from grainline.session import shared_dir
from grainline.sources.tables import read_table

PERIOD_MONTHS = {"quarter": 3, "year": 12}
# Ranks summed together; one row per block carries the running total onwards.
RANKS_PER_BLOCK = 1_000_000
# Order lines whose pairs are counted in one task, and products of one order paired in one task.
LINES_PER_BLOCK, PRODUCTS_PER_PIECE = 100_000, 100


def revenue_change_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per week, quarter and year, with the change from the
    calendar period directly before, null where that one has no order.

    Orders are summed per day first, so the periods are built from one row a day.
    """
    heads = order_heads(read_table(spark, source_dir, "shop_orders"), "order_date")
    days = (lines_per_order(read_table(spark, source_dir, "order_items")).join(heads, "order_id")
            .groupBy(strict_date("order_date").alias("day"))
            .agg(F.count("*").alias("n_orders"), money_sum(F.col("amount")).alias("revenue"))
            .where(F.col("day").isNotNull()))
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("starts_on"))
                       for p in ("week", *PERIOD_MONTHS)])
    periods = (days.select("n_orders", "revenue", F.inline(starts)).groupBy("period", "starts_on")
               .agg(F.sum("n_orders").alias("n_orders"),
                    money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue")))
    before = F.date_sub("starts_on", 7)
    for period, months in PERIOD_MONTHS.items():
        before = F.when(F.col("period") == period, F.add_months("starts_on", -months)).otherwise(before)
    earlier = Window.partitionBy("period").orderBy("starts_on")
    change = F.when(F.lag("starts_on").over(earlier) == before,
                    F.col("revenue") - F.lag("revenue").over(earlier))
    return periods.withColumn("revenue_change", money(change))


REVENUE_CHANGE_BY_PERIOD_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, {date_sql('order_date')} AS day FROM shop_orders),
     i AS (SELECT order_id, sum(quantity * unit_price) AS amount
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
     p AS (SELECT period, CAST(date_trunc(period, day) AS DATE) AS starts_on,
                  CAST(count(*) AS BIGINT) AS n_orders, CAST(coalesce(sum(amount), 0) AS {SQL_MONEY}) AS revenue
           FROM o JOIN i ON o.order_id = i.order_id, (VALUES ('week'), ('quarter'), ('year')) v(period)
           WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT p.period, p.starts_on, p.n_orders, p.revenue, CAST(p.revenue - b.revenue AS {SQL_MONEY}) AS revenue_change
FROM p LEFT JOIN p b ON b.period = p.period AND p.starts_on = b.starts_on + CASE p.period
    WHEN 'week' THEN INTERVAL 7 DAY WHEN 'quarter' THEN INTERVAL 3 MONTH ELSE INTERVAL 1 YEAR END
"""


def product_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with a priced line by revenue, with the running sum over the
    better-selling ones and its share of all revenue.

    Running sums are taken within blocks of ranks; only one row per block is
    summed in order over the whole table."""
    shared_dir(spark)
    lines = distinct_rows(read_table(spark, source_dir, "order_items")).where(F.col("unit_price").isNotNull())
    revenue = lines.groupBy("product_id").agg(money_sum(line_amount()).alias("revenue")).checkpoint()
    ranked = number_rows(revenue, [F.col("revenue").desc(), F.col("product_id").asc()], out="revenue_rank")
    ranked = ranked.withColumn("block", F.floor((F.col("revenue_rank") - 1) / RANKS_PER_BLOCK))
    every = Window.orderBy("block")
    blocks = ranked.groupBy("block").agg(F.sum("revenue").alias("own")).select(
        "block", (F.sum("own").over(every) - F.col("own")).alias("before"),
        F.sum("own").over(Window.partitionBy()).alias("total"))
    within = F.sum("revenue").over(Window.partitionBy("block").orderBy("revenue_rank"))
    return (ranked.withColumn("within", within).join(F.broadcast(blocks), "block")
            .withColumn("running_revenue", money(F.col("before") + F.col("within")))
            .select("product_id", "revenue", "revenue_rank", "running_revenue",
                    F.when(F.col("total") != 0, F.col("running_revenue").cast("double") / F.col("total").cast("double"))
                    .alias("running_share")))


PRODUCT_REVENUE_SHARE_SQL = f"""
WITH r AS (SELECT product_id, CAST(sum(quantity * unit_price) AS {SQL_MONEY}) AS revenue
           FROM (SELECT DISTINCT * FROM order_items) WHERE unit_price IS NOT NULL GROUP BY product_id),
     s AS (SELECT product_id, revenue,
                  CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS BIGINT) AS revenue_rank,
                  CAST(sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS {SQL_MONEY}) AS running_revenue,
                  sum(revenue) OVER () AS total FROM r)
SELECT product_id, revenue, revenue_rank, running_revenue,
       CASE WHEN total <> 0 THEN CAST(running_revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS running_share
FROM s
"""


def products_bought_together(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products most often found in the same orders as each product.

    Each pair is counted once per order, lower id first, and mirrored after
    counting. Pairs are made and counted within blocks of orders first, then over
    all blocks. There are as many blocks as the lines need, so that the memory of
    a task does not grow with the table. Large orders are cut into pieces that go
    to several blocks."""
    items = read_table(spark, source_dir, "order_items")
    n = max(1, math.ceil(items.count() / LINES_PER_BLOCK))
    orders = (items.where("order_id IS NOT NULL").groupBy("order_id")
              .agg(F.collect_set("product_id").alias("products")).where(F.size("products") > 1))
    pieces = orders.select("order_id", "products", F.explode(
        F.sequence(F.lit(1), F.size("products"), F.lit(PRODUCTS_PER_PIECE))).alias("start"))
    blocks = (pieces.withColumn("block", F.pmod(F.xxhash64("order_id", "start"), F.lit(n))).repartition(n, "block")
              .select("block", "products", F.explode(F.slice("products", F.col("start"), PRODUCTS_PER_PIECE)).alias("product_id"))
              .select("block", "product_id", F.explode("products").alias("companion_id"))
              .where(F.col("product_id") < F.col("companion_id")))
    pairs = (blocks.groupBy("block", "product_id", "companion_id").agg(F.count("*").alias("n_orders"))
             .repartition(n, "product_id", "companion_id")
             .groupBy("product_id", "companion_id").agg(F.sum("n_orders").alias("n_orders")))
    both = pairs.select("n_orders", F.inline(F.array(
        F.struct("product_id", "companion_id"),
        F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")))))
    best = Window.partitionBy("product_id").orderBy(F.col("n_orders").desc(), "companion_id")
    return (both.withColumn("companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= k)
            .select("product_id", F.col("companion_rank").cast("long").alias("companion_rank"),
                    "companion_id", "n_orders"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
     p AS (SELECT a.product_id, c.product_id AS companion_id, CAST(count(*) AS BIGINT) AS n_orders
           FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id <> c.product_id GROUP BY 1, 2)
SELECT product_id, CAST(row_number() OVER best AS BIGINT) AS companion_rank, companion_id, n_orders
FROM p WINDOW best AS (PARTITION BY product_id ORDER BY n_orders DESC, companion_id)
QUALIFY row_number() OVER best <= 10
"""
