"""Bootstrap and incrementally refresh the Silver tables of multiple feeds concurrently."""

from functools import partial

from tallyhouse.plans.bronze.ingest import ingest, load_export
from tallyhouse.plans.silver.customers import refresh_customers
from tallyhouse.plans.silver.merchants import refresh_merchants
from tallyhouse.plans.silver.payments import absorb_export, refresh_payments
from tallyhouse.session import run_together
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS, TRANSACTIONS, Feed
from tallyhouse.sources.replay import restore_landing
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

_REFRESH_BY_FEED = {
    TRANSACTIONS: refresh_payments,
    CUSTOMERS: refresh_customers,
    MERCHANTS: refresh_merchants,
}


def bootstrap_from_export(warehouse: Warehouse, data_dir: str, *feeds: Feed) -> str:
    """Build Silver from an export and restore the export's unprocessed files.

    Returns the landing directory containing those files, to pass to `process_new_files`.
    """

    def bootstrap_feed(feed: Feed) -> None:
        if feed == TRANSACTIONS:
            absorb_export(warehouse, data_dir)
        else:
            load_export(warehouse, data_dir, feed)
            _REFRESH_BY_FEED[feed](warehouse)

    restore = partial(restore_landing, warehouse.spark, data_dir, *feeds)
    return run_together(
        warehouse.spark, restore, *(partial(bootstrap_feed, feed) for feed in feeds)
    )[0]


def process_new_files(
    warehouse: Warehouse, landing_dir: str, *feeds: Feed
) -> list[Table]:
    """Ingest each feed's new files into Bronze, then refresh and return the Silver tables."""

    def process_feed(feed: Feed) -> Table:
        ingest(warehouse, landing_dir, feed)
        return _REFRESH_BY_FEED[feed](warehouse)

    return run_together(
        warehouse.spark, *(partial(process_feed, feed) for feed in feeds)
    )
