"""End-to-end pipeline from JSON exports to published reports."""

from ordermart.jobs.bootstrap import create_tables
from ordermart.jobs.dimensions import build_dimensions
from ordermart.jobs.load import DEFAULT_LOAD_RULES, LoadRules, load_exports
from ordermart.jobs.publish import publish_reports
from ordermart.sources.warehouse import Warehouse


def refresh_all(
    warehouse: Warehouse,
    export_path: str,
    report_dir: str,
    rules: LoadRules = DEFAULT_LOAD_RULES,
) -> None:
    """Create tables, load exports, build dimensions and publish reports. Safe to rerun."""
    create_tables(warehouse)
    load_exports(warehouse, export_path, rules)
    build_dimensions(warehouse)
    publish_reports(warehouse, report_dir)
