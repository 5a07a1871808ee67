"""The bank: accounts, merchants and a signed transaction ledger."""

from pyspark.sql import types as T

from grainline.model import DATE, Column, DatasetSpec, ForeignKey, TableSpec

ID = T.LongType()

ACCOUNTS = TableSpec(
    name="accounts",
    grain="one row per bank account",
    columns=(
        Column("account_id", ID, comment="account key"),
        Column("customer_name", T.StringType(), comment="account holder"),
        Column("account_type", T.StringType(), comment="courant or épargne"),
        Column("opened_at", T.StringType(), comment="opening day as yyyy-MM-dd text"),
    ),
    text_dates={"opened_at": DATE},
    domains={"account_type": ("courant", "épargne")},
)

MERCHANTS = TableSpec(
    name="merchants",
    grain="one row per merchant",
    columns=(
        Column("merchant_id", ID, comment="merchant key"),
        Column("merchant_name", T.StringType(), comment="name as written"),
        Column("category", T.StringType(), comment="spending category"),
    ),
)

BANK_TRANSACTIONS = TableSpec(
    name="bank_transactions",
    grain="one row per ledger movement; a transfer is two legs",
    columns=(
        Column("transaction_id", ID, comment="transaction key"),
        Column("account_id", ID, comment="account moved"),
        Column("merchant_id", ID, True, "merchant; null when there is none"),
        Column("amount", T.DecimalType(12, 2), comment="signed: negative is money out"),
        Column("transaction_type", T.StringType(), comment="debit, credit or transfer"),
        Column("transaction_date", T.StringType(), comment="booking day as yyyy-MM-dd text"),
        Column("status", T.StringType(), comment="completed, pending or failed"),
    ),
    foreign_keys=(ForeignKey("account_id", "accounts", "account_id"),
                  ForeignKey("merchant_id", "merchants", "merchant_id")),
    text_dates={"transaction_date": DATE},
    domains={"transaction_type": ("debit", "credit", "transfer"),
             "status": ("completed", "pending", "failed")},
)

BANK = DatasetSpec(
    name="bank",
    tables=(ACCOUNTS, MERCHANTS, BANK_TRANSACTIONS),
    typed_view="transactions_typed",
    typed_table="bank_transactions",
)
