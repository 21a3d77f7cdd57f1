"""Column builders: rules compiled to native Spark expressions (no Python UDFs)."""

from chanlytics.functions.channels import (
    dimension_stats_name,
    dimension_target,
    sales_channel_key,
    stats_handle,
)
from chanlytics.functions.dates import business_date, with_business_date
from chanlytics.functions.labels import with_labels
from chanlytics.functions.numbers import is_plain_number, with_order_numbers
from chanlytics.functions.text import blank_to_null, strip_unicode

__all__ = [
    "strip_unicode",
    "blank_to_null",
    "with_labels",
    "with_business_date",
    "business_date",
    "with_order_numbers",
    "is_plain_number",
    "stats_handle",
    "sales_channel_key",
    "dimension_target",
    "dimension_stats_name",
]
