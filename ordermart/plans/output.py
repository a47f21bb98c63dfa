"""Output formatting for named query results."""

from pyspark.sql import DataFrame


def cast_decimals_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` (default: all), casting decimals to double. Call after all arithmetic."""
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            (
                f"CAST({name} AS DOUBLE) AS {name}"
                if dtypes[name].startswith("decimal")
                else name
            )
            for name in columns or df.columns
        )
    )
