"""Spark-native analytics for social-media sales channels.

Turns landed JSON sales-feed responses into typed, deduplicated order tables
attributed to TikTok or Instagram, turns cumulative video counters into daily
gains, and combines both into daily, weekly and monthly reports.
"""

__version__ = "0.1.0"
