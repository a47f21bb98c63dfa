"""Synthetic documents and helpers for testing the corpus operators."""

import random
from itertools import product

import duckdb
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"

# Column names the operators use internally, which input columns could collide with.
CONFLICTING_COLUMNS = """id row_id key size count digest score kept shard slot range position listed_id words
    record label toxic quality fingerprint component_id row place order lines body""".split()

SYLLABLES = {
    "xa": "ka lo mi ne ru sa te vo".split(),
    "yo": "bre dun fal gor hiz pex wu zy".split(),
}


class TextGenerator(random.Random):
    """Generate sentences of synthetic words whose frequencies follow Zipf's law."""

    def __init__(self, seed, lang="xa"):
        super().__init__(seed)
        syllables = SYLLABLES[lang]
        self.lexicon = [
            "".join(word) for n in (1, 2, 3) for word in product(syllables, repeat=n)
        ]
        self.weights = [1 / rank for rank in range(1, len(self.lexicon) + 1)]

    def words(self, count):
        return self.choices(self.lexicon, self.weights, k=count)

    def text(self, num_sentences):
        return " ".join(
            " ".join(self.words(9)).capitalize() + "." for _ in range(num_sentences)
        )


def documents(spark, rows):
    """Build a DataFrame from texts (assigned IDs from 0) or (doc_id, text[, lang]) tuples."""
    records = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    return frame(
        spark, DOCUMENT_SCHEMA, [(*row, "xa")[:3] for row in records]
    ).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_records(df)}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, query, **tables):
    with duckdb.connect() as conn:
        for name in ("documents", "conversations"):
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(query).to_arrow_table()
