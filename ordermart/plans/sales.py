"""Datasets derived from the source tables and shared by most revenue queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from ordermart.operators import customers, facts
from ordermart.sources.tables import SourceTables


class SalesDatasets(SourceTables):
    """Source tables plus fact and customer datasets derived without a persisted warehouse."""

    @cached_property
    def all_lines(self) -> DataFrame:
        """Line-level facts for all order statuses."""
        return facts.line_facts(self.headers, self.lines)

    @cached_property
    def delivered_lines(self) -> DataFrame:
        """Line-level facts for delivered orders."""
        return facts.delivered(self.all_lines)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        """Facts for delivered orders, aggregated per order."""
        return facts.delivered(facts.order_facts(self.headers, self.lines))

    @cached_property
    def current_customers(self) -> DataFrame:
        """Each customer's current name and segment."""
        return customers.latest_versions(self.headers)
