"""Bank jobs: signed-amount readings, typed transactions, merchant joins,
balances and the pairing of transfer legs.

Only rows whose status is exactly ``completed`` are flows; pending and failed
rows are kept out of every ledger reading. Exact repeated rows count once.
Accounts are skewed, so deduplication spreads rows by all columns and the
per-account aggregates combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.functions.dates import month_start, strict_date
from grainline.functions.money import MONEY, money, money_sum
from grainline.operators.dedup import distinct_rows
from grainline.operators.measures import readings
from grainline.operators.skew import hot_keys, skew_join
from grainline.plans.sqltext import MONEY as SQL_MONEY
from grainline.plans.sqltext import date_sql
from grainline.sources.tables import read_table

COMPLETED = "completed"


# What a job on account movements reads of the ledger.
MOVEMENT = ("account_id", "transaction_date", "amount")


def completed(tx: DataFrame, *columns: str) -> DataFrame:
    """Distinct ledger rows whose status is exactly 'completed'.

    Rows of one ``transaction_id`` are copies of each other, so the id and the
    ``columns`` a job needs tell rows apart as well as all columns do."""
    rows = tx.where(F.col("status") == COMPLETED)
    return distinct_rows(rows.select("transaction_id", *columns) if columns else rows)


def signed_sums(column: str = "amount") -> list[Column]:
    """net, credits, debits and volume of a signed amount column."""
    amount = F.col(column)
    return [money_sum(amount).alias("net"),
            money_sum(F.when(amount > 0, amount)).alias("credits"),
            money_sum(F.when(amount < 0, amount)).alias("debits"),
            money_sum(F.abs(amount)).alias("volume")]


SIGNED_NOTES = {
    "net": "sum of all amounts: money in minus money out",
    "credits": "sum of positive amounts: money in",
    "debits": "sum of negative amounts: money out, itself negative",
    "volume": "sum of absolute amounts: money moved in either direction",
}


def signed_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net, credits, debits and volume of completed transactions."""
    row = completed(read_table(spark, source_dir, "bank_transactions"), "amount").agg(*signed_sums())
    return readings(row, [(m, m) for m in SIGNED_NOTES], MONEY, SIGNED_NOTES)


_SIGNED_SQL = f"""CAST(sum(amount) AS {SQL_MONEY}) AS net,
       CAST(sum(amount) FILTER (WHERE amount > 0) AS {SQL_MONEY}) AS credits,
       CAST(sum(amount) FILTER (WHERE amount < 0) AS {SQL_MONEY}) AS debits,
       CAST(sum(abs(amount)) AS {SQL_MONEY}) AS volume"""

SIGNED_AMOUNTS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE status = 'completed'),
     s AS (SELECT {_SIGNED_SQL} FROM t)
SELECT 'net' AS measure, net AS value, '{SIGNED_NOTES["net"]}' AS reading FROM s
UNION ALL SELECT 'credits', credits, '{SIGNED_NOTES["credits"]}' FROM s
UNION ALL SELECT 'debits', debits, '{SIGNED_NOTES["debits"]}' FROM s
UNION ALL SELECT 'volume', volume, '{SIGNED_NOTES["volume"]}' FROM s
"""


def signed_amounts_per_account(tx: DataFrame) -> DataFrame:
    return completed(tx, "account_id", "amount").groupBy("account_id").agg(*signed_sums())


def signed_amounts_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net, credits, debits and volume of completed transactions per account."""
    return signed_amounts_per_account(read_table(spark, source_dir, "bank_transactions"))


SIGNED_AMOUNTS_BY_ACCOUNT_SQL = f"""
SELECT account_id, {_SIGNED_SQL}
FROM (SELECT DISTINCT * FROM bank_transactions WHERE status = 'completed')
GROUP BY account_id
"""


def signed_amounts_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same readings per status as written, to show what pending and
    failed rows would add to an unfiltered total."""
    tx = distinct_rows(read_table(spark, source_dir, "bank_transactions").select("transaction_id", "status", "amount"))
    return tx.groupBy("status").agg(F.count("*").alias("n_transactions"), *signed_sums())


SIGNED_AMOUNTS_BY_STATUS_SQL = f"""
SELECT status, CAST(count(*) AS BIGINT) AS n_transactions, {_SIGNED_SQL}
FROM (SELECT DISTINCT * FROM bank_transactions)
GROUP BY status
"""


def typed_transactions(tx: DataFrame) -> DataFrame:
    return tx.withColumn("transaction_date", strict_date("transaction_date"))


def transactions_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction row with its text date read strictly as a date."""
    return typed_transactions(read_table(spark, source_dir, "bank_transactions"))


TRANSACTIONS_TYPED_SQL = f"""
SELECT transaction_id, account_id, merchant_id, amount, transaction_type,
       {date_sql('transaction_date')} AS transaction_date, status
FROM bank_transactions
"""


def transactions_with_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct transactions joined to a known merchant."""
    raw = read_table(spark, source_dir, "bank_transactions")
    tx = distinct_rows(raw).where(F.col("merchant_id").isNotNull())
    merchants = read_table(spark, source_dir, "merchants")
    return skew_join(tx, merchants, "merchant_id", hot=hot_keys(raw, "merchant_id")).select(
        "transaction_id", "account_id", "amount", "merchant_id", "merchant_name", "category")


TRANSACTIONS_WITH_MERCHANT_SQL = """
SELECT t.transaction_id, t.account_id, t.amount, t.merchant_id, m.merchant_name, m.category
FROM (SELECT DISTINCT * FROM bank_transactions) t JOIN merchants m ON t.merchant_id = m.merchant_id
"""


def transactions_with_optional_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct transactions with their merchant when there is a known one."""
    raw = read_table(spark, source_dir, "bank_transactions")
    merchants = read_table(spark, source_dir, "merchants")
    return skew_join(distinct_rows(raw), merchants, "merchant_id", "left",
                     hot=hot_keys(raw, "merchant_id")).select(
        "transaction_id", "account_id", "amount", "transaction_type", "merchant_id",
        "merchant_name", "category")


TRANSACTIONS_WITH_OPTIONAL_MERCHANT_SQL = """
SELECT t.transaction_id, t.account_id, t.amount, t.transaction_type, t.merchant_id,
       m.merchant_name, m.category
FROM (SELECT DISTINCT * FROM bank_transactions) t LEFT JOIN merchants m ON t.merchant_id = m.merchant_id
"""


def merchant_category_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed card spending and refunds per merchant category.

    Rows are combined per merchant before meeting the merchant table, so the
    join carries one row per merchant.
    """
    tx = completed(read_table(spark, source_dir, "bank_transactions"), "merchant_id", "amount").where(
        F.col("merchant_id").isNotNull())
    per_merchant = tx.groupBy("merchant_id").agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("out"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("back"))
    merchants = read_table(spark, source_dir, "merchants").select("merchant_id", "category")
    return (per_merchant.join(merchants, "merchant_id").groupBy("category")
            .agg(F.sum("n").cast("long").alias("n_transactions"),
                 money(-F.sum("out")).alias("spend"),
                 money_sum(F.col("back")).alias("refunds")))


MERCHANT_CATEGORY_SPEND_SQL = f"""
SELECT m.category, CAST(count(*) AS BIGINT) AS n_transactions,
       CAST(-sum(t.amount) FILTER (WHERE t.amount < 0) AS {SQL_MONEY}) AS spend,
       CAST(sum(t.amount) FILTER (WHERE t.amount > 0) AS {SQL_MONEY}) AS refunds
FROM (SELECT DISTINCT * FROM bank_transactions WHERE status = 'completed') t
JOIN merchants m ON t.merchant_id = m.merchant_id
GROUP BY m.category
"""


def monthly_net_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net of completed transactions per account and calendar month."""
    tx = completed(read_table(spark, source_dir, "bank_transactions"), *MOVEMENT)
    return tx.groupBy("account_id", month_start(strict_date("transaction_date")).alias("month")).agg(
        F.count("*").alias("n_transactions"), money_sum(F.col("amount")).alias("net"))


MONTHLY_NET_BY_ACCOUNT_SQL = f"""
SELECT account_id, CAST(date_trunc('month', {date_sql('transaction_date')}) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_transactions, CAST(sum(amount) AS {SQL_MONEY}) AS net
FROM (SELECT DISTINCT * FROM bank_transactions WHERE status = 'completed')
GROUP BY 1, 2
"""


def daily_account_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-of-day running balance of each account from completed rows.

    Rows are deduplicated (copies collapse map-side) and summed per (account,
    date text), combined map-side; a valid text names exactly one day, so
    grouping by the text is grouping by the day. The running sum then orders
    one row per day of each account, so even the busiest account's window
    holds a few thousand rows at most.
    """
    tx = completed(read_table(spark, source_dir, "bank_transactions"), *MOVEMENT)
    days = (tx
            .where(strict_date("transaction_date").isNotNull())
            .groupBy("account_id", "transaction_date").agg(money_sum(F.col("amount")).alias("day_net"))
            .select("account_id", strict_date("transaction_date").alias("day"), "day_net"))
    upto = Window.partitionBy("account_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("balance", money(F.sum("day_net").over(upto)))


DAILY_ACCOUNT_BALANCES_SQL = f"""
WITH d AS (
  SELECT account_id, {date_sql('transaction_date')} AS day, CAST(sum(amount) AS {SQL_MONEY}) AS day_net
  FROM (SELECT DISTINCT * FROM bank_transactions WHERE status = 'completed')
  WHERE {date_sql('transaction_date')} IS NOT NULL
  GROUP BY 1, 2)
SELECT account_id, day, day_net,
       CAST(sum(day_net) OVER (PARTITION BY account_id ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {SQL_MONEY}) AS balance
FROM d
"""


def overdraft_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each account was overdrawn, for how long and how deeply.

    A period runs from the first day that ends below zero to the next one that does
    not; ``ends_on`` and ``n_days`` are null while it lasts. Days are numbered by the
    covered days before them, which puts each period and the day that ends it together.
    """
    earlier = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("balance") < 0
    days = daily_account_balances(spark, source_dir).withColumn(
        "period", F.coalesce(F.count_if(~below).over(earlier), F.lit(0)))
    return (days.groupBy("account_id", "period")
            .agg(F.min(F.when(below, F.col("day"))).alias("starts_on"), F.min(F.when(~below, F.col("day"))).alias("ends_on"),
                 F.min("balance").alias("lowest_balance"))
            .where(F.col("starts_on").isNotNull())
            .select("account_id", "starts_on", "ends_on", F.datediff("ends_on", "starts_on").alias("n_days"),
                    money(F.least("lowest_balance", F.lit(0))).alias("lowest_balance")))


OVERDRAFT_PERIODS_SQL = f"""
WITH b AS ({DAILY_ACCOUNT_BALANCES_SQL}),
     s AS (SELECT *, coalesce(lag(balance) OVER (PARTITION BY account_id ORDER BY day), 0) AS before FROM b),
     p AS (SELECT account_id, day AS starts_on, (SELECT min(e.day) FROM b e WHERE e.account_id = s.account_id
                  AND e.day > s.day AND e.balance >= 0) AS ends_on
           FROM s WHERE balance < 0 AND before >= 0)
SELECT p.*, CAST(ends_on - starts_on AS INT) AS n_days,
       (SELECT min(balance) FROM b WHERE b.account_id = p.account_id AND b.day >= starts_on
        AND (ends_on IS NULL OR b.day < ends_on)) AS lowest_balance
FROM p
"""


def dormant_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with no completed transaction."""
    accounts = read_table(spark, source_dir, "accounts")
    active = (read_table(spark, source_dir, "bank_transactions")
              .where(F.col("status") == COMPLETED).select("account_id").distinct())
    return accounts.join(active, "account_id", "left_anti").select(
        "account_id", "customer_name", "account_type")


DORMANT_ACCOUNTS_SQL = """
SELECT account_id, customer_name, account_type FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM bank_transactions t
                  WHERE t.account_id = a.account_id AND t.status = 'completed')
"""


def transfer_pairs(tx: DataFrame) -> DataFrame:
    """Pair the -x and +x legs of transfers on one account and day.

    Legs are grouped by (account, date text, absolute amount); within a group
    debit and credit legs are each ranked by transaction id and the k-th
    debit pairs with the k-th credit, so repeated equal transfers pair one to
    one, and a leg with no k-th partner stays unpaired. Legs are deduplicated
    with copies collapsing map-side, then partitioned once by (account, date,
    amount), which serves both the rank and the pairing aggregate; a busy
    account is spread over its days and amounts.
    """
    group = ["account_id", "transaction_date", "size"]
    legs = (distinct_rows(tx.where((F.col("transaction_type") == "transfer") & (F.col("amount") != 0)))
            .select("account_id", "transaction_date", F.abs("amount").alias("size"),
                    (F.col("amount") < 0).alias("is_debit"), "transaction_id")
            .repartition(*group))
    rank = F.row_number().over(Window.partitionBy(*group, "is_debit").orderBy("transaction_id"))
    ranked = legs.withColumn("k", rank)
    leg_id = F.col("transaction_id")
    return (ranked.groupBy(*group, "k")
            .agg(F.max(F.when(F.col("is_debit"), leg_id)).alias("debit_id"),
                 F.max(F.when(~F.col("is_debit"), leg_id)).alias("credit_id"))
            .select("account_id", "transaction_date", F.col("size").alias("amount"), "debit_id", "credit_id"))


def offsetting_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfer pairs and unpaired legs of every account and day."""
    return transfer_pairs(read_table(spark, source_dir, "bank_transactions"))


OFFSETTING_TRANSFERS_SQL = """
WITH legs AS (
  SELECT account_id, transaction_date, abs(amount) AS amount, amount < 0 AS is_debit, transaction_id,
         row_number() OVER (PARTITION BY account_id, transaction_date, abs(amount), amount < 0
                            ORDER BY transaction_id) AS k
  FROM (SELECT DISTINCT * FROM bank_transactions WHERE transaction_type = 'transfer' AND amount <> 0)),
  d AS (SELECT * FROM legs WHERE is_debit), c AS (SELECT * FROM legs WHERE NOT is_debit)
SELECT coalesce(d.account_id, c.account_id) AS account_id,
       coalesce(d.transaction_date, c.transaction_date) AS transaction_date,
       coalesce(d.amount, c.amount) AS amount,
       d.transaction_id AS debit_id, c.transaction_id AS credit_id
FROM d FULL JOIN c ON d.account_id = c.account_id AND d.transaction_date = c.transaction_date
                  AND d.amount = c.amount AND d.k = c.k
"""


def account_monthly_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening balance, credits, debits and closing balance per account and
    calendar month, from distinct completed rows with a readable date.

    Rows are summed per (account, month) first, so the running balance is a
    window over one row per month of each account.
    """
    tx = completed(read_table(spark, source_dir, "bank_transactions"), *MOVEMENT)
    a = F.col("amount")
    months = (tx.select("account_id", month_start(strict_date("transaction_date")).alias("month"), "amount")
              .where(F.col("month").isNotNull())
              .groupBy("account_id", "month")
              .agg(F.count("*").alias("n_transactions"),
                   money(F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0))).alias("credits"),
                   money(F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0))).alias("debits"),
                   money_sum(a).alias("net")))
    upto = Window.partitionBy("account_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    closing = money(F.sum("net").over(upto))
    return (months.withColumn("closing_balance", closing)
            .select("account_id", "month", money(F.col("closing_balance") - F.col("net")).alias("opening_balance"),
                    "credits", "debits", "closing_balance", "n_transactions"))


ACCOUNT_MONTHLY_STATEMENT_SQL = f"""
WITH m AS (
  SELECT account_id, CAST(date_trunc('month', {date_sql('transaction_date')}) AS DATE) AS month,
         CAST(count(*) AS BIGINT) AS n_transactions,
         CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS {SQL_MONEY}) AS credits,
         CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS {SQL_MONEY}) AS debits,
         CAST(sum(amount) AS {SQL_MONEY}) AS net
  FROM (SELECT DISTINCT * FROM bank_transactions WHERE status = 'completed')
  WHERE {date_sql('transaction_date')} IS NOT NULL
  GROUP BY 1, 2),
  c AS (SELECT *, CAST(sum(net) OVER (PARTITION BY account_id ORDER BY month
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {SQL_MONEY}) AS closing_balance FROM m)
SELECT account_id, month, CAST(closing_balance - net AS {SQL_MONEY}) AS opening_balance, credits, debits,
       closing_balance, n_transactions
FROM c
"""
