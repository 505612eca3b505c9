"""Role-based views of the customer history, with PII masked according to the role.

Each role has its own table, so access can be granted per directory at the storage layer.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.masking import mask_keep_first, mask_keep_last, pseudonymize
from tallyhouse.operators.history import START_COLUMN
from tallyhouse.plans.silver.customers import HISTORY
from tallyhouse.session import run_together
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

ROLES = ("compliance", "support", "analyst")


def build_role_view(history: DataFrame, role: str, secret: str) -> DataFrame:
    """Return the history with name and phone unmasked (compliance), masked (support) or tokenized.

    Columns are selected from an allowlist, so a column added upstream cannot leak by accident.
    """
    if not secret:
        raise ValueError(
            "without a secret, tokens could be reversed by trying all phone numbers"
        )
    name, phone = {
        "compliance": (col("full_name"), col("phone")),
        "support": (mask_keep_first("full_name"), mask_keep_last("phone")),
        "analyst": (pseudonymize("full_name", secret), pseudonymize("phone", secret)),
    }[role]
    return history.select(
        lit(role).alias("reader_role"),
        "customer_id",
        START_COLUMN,
        name.alias("full_name"),
        phone.alias("phone"),
        "city",
        "kyc_level",
        "status",
    )


def view_table(role: str) -> str:
    """Return the table name of a role's view."""
    return f"customers_for_{role}"


def publish_views(warehouse: Warehouse, secret: str) -> list[Table]:
    """Write each role's view of the customer history and return the tables."""
    history = warehouse.read(HISTORY)

    def publish(role: str) -> Table:
        return warehouse.table(view_table(role)).overwrite(
            build_role_view(history, role, secret)
        )

    return run_together(warehouse.spark, *(partial(publish, role) for role in ROLES))
