"""A Spark sales warehouse that builds a star schema and reports from order exports and feeds."""

from ordermart.session import build_session
from ordermart.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
