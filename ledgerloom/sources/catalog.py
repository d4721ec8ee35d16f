"""Declared schemas and primary keys for all tables that jobs read. Schemas are never inferred."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableDefinition:
    """A table's column DDL and primary key. Raw input tables may contain duplicate rows."""

    columns: str
    key: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema parsed from the column DDL."""
        return StructType.fromDDL(self.columns)

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [field.name for field in self.schema if not field.nullable]


LEDGER_TABLES = {
    "ledgers": TableDefinition(
        """ledger_id bigint not null, synced boolean not null, fact_balance decimal(18,2),
        forecast_years int""",
        key=("ledger_id",),
    ),
    "ledger_transactions": TableDefinition(
        """ledger_id bigint not null, transaction_id bigint not null, txn_date date not null,
        group_id bigint, subcategory_id bigint, description string, currency string,
        repeat_interval string not null, updated_at timestamp, origin string not null""",
        key=("ledger_id", "transaction_id"),
    ),
    "ledger_items": TableDefinition(
        """ledger_id bigint not null, transaction_id bigint not null, item_seq int not null,
        user_id bigint, amount decimal(18,2), base_amount decimal(18,2)""",
        key=("ledger_id", "transaction_id", "item_seq"),
    ),
    "ledger_groups": TableDefinition(
        "ledger_id bigint not null, group_id bigint not null, group_name string",
        key=("ledger_id", "group_id"),
    ),
    "ledger_users": TableDefinition(
        "ledger_id bigint not null, user_id bigint not null, user_name string",
        key=("ledger_id", "user_id"),
    ),
    "categories": TableDefinition(
        "category_id bigint not null, category string", key=("category_id",)
    ),
    "subcategories": TableDefinition(
        "subcategory_id bigint not null, subcategory string, category_id bigint",
        key=("subcategory_id",),
    ),
    "posted_income": TableDefinition(
        """entry_id bigint not null, ledger_id bigint not null, transaction_id bigint not null,
        txn_date date, subcategory_id bigint, description string, repeat_interval string,
        amount decimal(18,2)""",
        key=("entry_id",),
    ),
    "imported_transactions": TableDefinition(
        """ledger_id bigint not null, old_id bigint not null, transaction_id bigint not null,
        dumped_version timestamp""",
        key=("ledger_id", "old_id"),
    ),
    "superseded_transactions": TableDefinition(
        "ledger_id bigint not null, old_id bigint not null", key=("ledger_id", "old_id")
    ),
    "imported_items": TableDefinition(
        "ledger_id bigint not null, item_id bigint not null, transaction_id bigint not null",
        key=("ledger_id", "item_id"),
    ),
    "monthly_totals": TableDefinition(
        """ledger_id bigint not null, report_month string not null, income decimal(28,2),
        expenses decimal(28,2), unpriced_count bigint, row_count bigint""",
        key=("ledger_id", "report_month"),
    ),
}

INPUT_TABLES = {
    "expense_feed": TableDefinition(
        """feed_pos bigint not null, ledger_id bigint not null, expense_id bigint not null,
        expense_date string, group_id bigint, description string, currency_code string,
        repeat_interval string, updated_at string, deleted_at string,
        category struct<name: string>, users array<struct<id: bigint, paid_share: string>>"""
    ),
    "group_feed": TableDefinition(
        """feed_pos bigint not null, ledger_id bigint not null, group_id bigint not null,
        group_name string"""
    ),
    "friend_feed": TableDefinition(
        """feed_pos bigint not null, ledger_id bigint not null, friend_id bigint not null,
        first_name string, last_name string,
        balances array<struct<currency_code: string, amount: string>>"""
    ),
    "category_tree": TableDefinition(
        """feed_pos bigint not null, category_id bigint not null, category string,
        subcategories array<struct<id: bigint, name: string>>"""
    ),
    "income_entries": TableDefinition(
        """entry_id bigint not null, ledger_id bigint not null, entered_at timestamp not null,
        category string, amount string, entry_date string, repeat_interval string"""
    ),
    "rate_docs": TableDefinition(
        "doc_id bigint not null, currency string not null, rate_date date not null, body string"
    ),
}

STREAM_TABLES = {
    "applied_positions": TableDefinition(
        "ledger_id bigint not null, transaction_id bigint not null, feed_pos bigint not null",
        key=("ledger_id", "transaction_id"),
    ),
    "open_items": TableDefinition(
        """ledger_id bigint not null, transaction_id bigint not null, item_seq int not null,
        amount decimal(18,2), reason string""",
        key=("ledger_id", "transaction_id", "item_seq"),
    ),
    "current_rates": TableDefinition(
        """currency string not null, target_currency string not null, rate decimal(18,8),
        rate_date date, doc_id bigint""",
        key=("currency", "target_currency"),
    ),
    "current_friends": TableDefinition(
        """ledger_id bigint not null, friend_id bigint not null, feed_pos bigint not null,
        balances array<struct<currency_code: string, amount: string>>""",
        key=("ledger_id", "friend_id"),
    ),
    "friend_debts": TableDefinition(
        """ledger_id bigint not null, currency string, owes decimal(28,2), owed decimal(28,2),
        net_debt decimal(28,2), balance_count bigint""",
        key=("ledger_id", "currency"),
    ),
    "current_expenses": TableDefinition(
        """ledger_id bigint not null, transaction_id bigint not null, feed_pos bigint not null,
        is_deleted boolean, month date, currency string, paid decimal(28,2)""",
        key=("ledger_id", "transaction_id"),
    ),
    "feed_spending": TableDefinition(
        """ledger_id bigint not null, report_month string not null, currency string,
        expense_count bigint, paid decimal(28,2)""",
        key=("ledger_id", "report_month", "currency"),
    ),
    "edit_activity": TableDefinition(
        """ledger_id bigint not null, edit_day date not null, change_count bigint,
        deletion_count bigint, backdated_count bigint""",
        key=("ledger_id", "edit_day"),
    ),
    "counted_positions": TableDefinition("feed_pos bigint not null", key=("feed_pos",)),
    "arrived_transactions": TableDefinition(
        "ledger_id bigint not null, transaction_id bigint not null, month date, kind string",
        key=("ledger_id", "transaction_id"),
    ),
    "waiting_payments": TableDefinition(
        """ledger_id bigint not null, transaction_id bigint not null, amount_eur decimal(28,2),
        row_count bigint""",
        key=("ledger_id", "transaction_id"),
    ),
    "running_totals": TableDefinition(
        """ledger_id bigint not null, report_month string not null, income decimal(28,2),
        expenses decimal(28,2), row_count bigint""",
        key=("ledger_id", "report_month"),
    ),
}

TABLES = LEDGER_TABLES | INPUT_TABLES | STREAM_TABLES
