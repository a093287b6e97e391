"""Readers of the raw extracts and loaders of the typed stored tables."""

from churnscope.sources.loaders import (
    check_lengths,
    conform_billing,
    conform_customer_updates,
    conform_customers,
    conform_usage,
    load_billing,
    load_customer_updates,
    load_customers,
    load_usage,
)
from churnscope.sources.tables import (
    billing,
    customer_updates,
    customers,
    present_columns,
    read_declared,
    stream_source,
    table_path,
    usage,
)

__all__ = [
    "billing",
    "check_lengths",
    "conform_billing",
    "conform_customer_updates",
    "conform_customers",
    "conform_usage",
    "customer_updates",
    "customers",
    "load_billing",
    "load_customer_updates",
    "load_customers",
    "load_usage",
    "present_columns",
    "read_declared",
    "stream_source",
    "table_path",
    "usage",
]
