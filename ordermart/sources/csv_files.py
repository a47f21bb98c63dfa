"""CSV I/O that preserves strings exactly, and a report reader that accepts legacy column names."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from ordermart.functions.money import PERCENT_TYPE, USD_AMOUNT_TYPE
from ordermart.sources.files import HadoopFileSystem

# RFC 4180: quotes are escaped by doubling and backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". Spark distinguishes them on read only
# when `nullValue` is a non-empty string.
_NULL_MARKER = "\x00null\x00"


@dataclass(frozen=True)
class ReportColumn:
    """A column of a published report, with the names it had in earlier releases."""

    name: str
    kind: str = "STRING"
    older_names: Sequence[str] = ()
    needed: bool = True


REPORT_COLUMNS = {
    "monthly_revenue": (
        ReportColumn("sales_month"),
        ReportColumn("total_revenue_usd", USD_AMOUNT_TYPE, ["total_revenue"]),
    ),
    "top_products": (
        ReportColumn("product_id"),
        ReportColumn("product_name", needed=False),
        ReportColumn("revenue", USD_AMOUNT_TYPE, ["revenue_usd"]),
        ReportColumn("pct_share", PERCENT_TYPE, ["percent_share"], needed=False),
    ),
    "revenue_by_segment_channel": (
        ReportColumn("segment", older_names=["customer_segment"]),
        ReportColumn("channel"),
        ReportColumn("revenue", USD_AMOUNT_TYPE, ["revenue_usd"]),
    ),
    "customer_rank": (
        ReportColumn("customer_id"),
        ReportColumn("full_name", needed=False),
        ReportColumn("order_count", "BIGINT", needed=False),
        ReportColumn(
            "total_revenue", USD_AMOUNT_TYPE, ["total_revenue_usd", "totalRevenue"]
        ),
        ReportColumn("revenue_rank", "BIGINT", needed=False),
    ),
    "revenue_by_historical_segment": (
        ReportColumn("segment"),
        ReportColumn("channel"),
        ReportColumn("revenue", USD_AMOUNT_TYPE),
    ),
    "customers_as_of": (
        *map(ReportColumn, ("customer_id", "full_name", "segment")),
        ReportColumn("effective_date", "DATE"),
        ReportColumn("expiration_date", "DATE"),
    ),
    "date_drilldown": (
        ReportColumn("level"),
        *(ReportColumn(name, "INT") for name in ("year", "quarter", "month")),
        ReportColumn("revenue", USD_AMOUNT_TYPE),
        ReportColumn("order_count", "BIGINT"),
    ),
}


class ReportFormatError(ValueError):
    """Raised when a required report column is not found under its current or legacy names."""


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV dataset at `path`, preserving sort order across part files."""
    formatted_decimals = {
        field.name: _strip_trailing_zeros(field.name)
        for field in df.schema
        if isinstance(field.dataType, DecimalType) and field.dataType.scale > 0
    }
    df.withColumns(formatted_decimals).write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite", lineSep="\n"
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with `schema` if given, otherwise as string columns named by the header."""
    options = {"multiLine": True, "nullValue": _NULL_MARKER, "mode": "FAILFAST"}
    return spark.read.options(**_CSV_OPTIONS, **options).csv(
        HadoopFileSystem(spark).require(path), schema
    )


def read_report(spark: SparkSession, path: str, report_name: str) -> DataFrame:
    """Read a published report into the current schema, resolving columns by header name only."""
    raw_df = read_csv(spark, path)

    def resolve_column(column: ReportColumn) -> Column:
        candidate_names = [column.name, *column.older_names]
        matched_names = [name for name in candidate_names if name in raw_df.columns]
        if column.needed and not matched_names:
            raise ReportFormatError(
                f"{path} has none of the columns {candidate_names}, only {raw_df.columns}"
            )
        return (
            F.coalesce(*matched_names, F.lit(None)).cast(column.kind).alias(column.name)
        )

    return raw_df.select(*map(resolve_column, REPORT_COLUMNS[report_name]))


def _strip_trailing_zeros(column_name: str) -> Column:
    string_expr = f"try_cast(`{column_name.replace('`', '``')}` AS STRING)"
    return F.expr(f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {string_expr}))")
