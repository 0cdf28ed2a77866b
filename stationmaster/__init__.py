"""Booking and retail analytics on Spark DataFrames.

Reports over bookings, passengers and trains, retail queries, route-network
traversal, data-quality checks, and a batch and streaming write path that
validates rows, derives columns, adds placeholder parents and records an audit
trail.  Every job is a composition of DataFrame operations planned by Catalyst.
"""

__all__ = ["schemas", "session"]
