"""Readers for landed responses and scraped tables."""

from chanlytics.sources.tables import (
    PAYLOAD_SCHEMA,
    SNAPSHOT_SCHEMA,
    LEGACY_ORDER_SCHEMA,
    read_feed_payloads,
    read_target_payloads,
    read_video_snapshots,
    read_legacy_orders,
    table_path,
)
from chanlytics.sources.payloads import scan_payloads, flatten_envelope, unwrap_records

__all__ = [
    "PAYLOAD_SCHEMA",
    "SNAPSHOT_SCHEMA",
    "LEGACY_ORDER_SCHEMA",
    "read_feed_payloads",
    "read_target_payloads",
    "read_video_snapshots",
    "read_legacy_orders",
    "table_path",
    "scan_payloads",
    "flatten_envelope",
    "unwrap_records",
]
