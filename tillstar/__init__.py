"""Retail sales analytics on Spark: build a validated star schema and reports from raw order lines."""

from tillstar.errors import (
    IntegrityError,
    PublicationError,
    UnknownNameError,
    ValidationError,
)
from tillstar.model.build import build_star
from tillstar.model.star import Between, Star, read_star
from tillstar.model.summary import cube, rollup, summarize
from tillstar.plans.consolidation import consolidate_history
from tillstar.plans.dashboard import load_star_csv, refresh_dashboard
from tillstar.plans.incremental import upsert_orders
from tillstar.plans.load import load_table, load_workbooks
from tillstar.plans.publish import publish_star, read_published_star
from tillstar.plans.repairs import recover_quarantine, withdraw_files
from tillstar.quality.validation import clean_feed, clean_sales
from tillstar.session import build_session
from tillstar.sources.publication import Publication

__all__ = [
    "Between",
    "IntegrityError",
    "Publication",
    "PublicationError",
    "Star",
    "UnknownNameError",
    "ValidationError",
    "build_session",
    "build_star",
    "clean_feed",
    "clean_sales",
    "consolidate_history",
    "cube",
    "load_star_csv",
    "load_table",
    "load_workbooks",
    "publish_star",
    "read_published_star",
    "read_star",
    "recover_quarantine",
    "refresh_dashboard",
    "rollup",
    "summarize",
    "upsert_orders",
    "withdraw_files",
]
