"""Detect benchmark contamination in a corpus, including copies with altered numbers, names or units.

Items and documents are normalized to templates, whose token windows are hashed and joined. Matching
windows with the same offset between an item and a document form an alignment. An alignment is valid
only if its slot bindings are consistent: each name or unit in the item maps to a single value in
the document, and distinct names stay distinct. Numbers are unconstrained, since two equal numbers
in a question need not be the same quantity.

Boilerplate such as "which of the following statements is true" may appear in thousands of items and
millions of documents. It is too short to count as a leak, so its windows are joined only for
document-item pairs that also share a non-boilerplate window. This pruning does not reduce recall.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.blocks import lengths_to_offsets, iter_text_blocks
from ordermart.llm.frames import (
    Materializer,
    row_id,
    scratch_tables,
    select_texts,
    sanitized_text,
    anti_join_ids,
)
from ordermart.llm.key_filter import build_filter, may_contain
from ordermart.llm.templates import (
    LITERAL,
    NAME,
    NUMBER,
    UNIT,
    Windows,
    as_template,
    template_windows,
    tokenize,
)
from ordermart.session import materialize

WINDOW = 6
PASSAGE_TOKENS = 13
ITEM_SHARE = 0.7

# Each reading is a normalization mode: (slot kinds, whether to keep operators). Several are needed
# because capitalization cannot identify names in an uppercased or lowercased copy, and an item that
# is mostly slots can only be matched by its values. The last matches copies without punctuation.
READINGS = (
    ((NUMBER, UNIT, NAME), True),
    ((NUMBER, UNIT), True),
    ((), True),
    ((), False),
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    passage_tokens: int = PASSAGE_TOKENS,
    item_share: float = ITEM_SHARE,
) -> DataFrame:
    """Return one row per leak with `row_id`, `item_id`, item `coverage` and `reparameterised`.

    An item has leaked into a document if one consistent alignment covers at least `passage_tokens`
    of its tokens, or all consistent alignments together cover at least `item_share` of it.
    `benchmark` must have `item_id` and `text` columns and may be of any size.

    An item shorter than `window` tokens is treated as a single window, so even a one-word item
    matches every document containing that word. Changed values are detected only in windows with
    at least `window` / 2 literal words or operators; other windows must match exactly.

    Null texts and texts with no tokens never match; all others are searched in full.
    Rows sharing a `doc_id` are treated as one document, and rows without one are keyed by text.
    Items are deduplicated, and an item without an id is reported with a null `item_id`. Other
    columns are ignored.
    """
    variant = F.xxhash64(sanitized_text()).alias("variant")
    items = select_texts(
        benchmark, F.col("item_id").cast("long").alias("id"), variant
    ).distinct()
    with scratch_tables(docs.sparkSession) as materializer:
        item_windows = _flag_boilerplate(
            _build_item_windows(items, window),
            window,
            passage_tokens,
            item_share,
            materializer,
        )
        key_filter = build_filter(
            item_windows.select("key").distinct(), item_windows.count()
        )
        short_lengths = (
            item_windows.where(F.col("n_tokens") < window)
            .select("n_tokens")
            .distinct()
            .collect()
        )
        corpus = select_texts(docs, row_id().alias("id"), variant)
        doc_windows = _extract_windows(
            corpus, window, [length for (length,) in short_lengths], key_filter
        )
        alignments = _build_alignments(
            _matches(doc_windows, item_windows, materializer), window
        )
        n_covered = F.size(F.array_distinct(F.flatten(F.collect_set("covered"))))
        return materialize(
            alignments.where(_bindings_are_consistent(F.col("bindings")))
            .groupBy("row_id", "item_id", "item_variant", "reading", "n_tokens")
            .agg(
                (n_covered / F.col("n_tokens")).alias("coverage"),
                F.max(F.size("covered")).alias("longest"),
                F.bool_or(
                    F.exists("bindings", lambda slot: slot.old != slot.new)
                ).alias("changed"),
            )
            .where(
                (F.col("longest") >= passage_tokens) | (F.col("coverage") >= item_share)
            )
            .groupBy("row_id", "item_id")
            .agg(
                F.max(F.struct("coverage", (~F.col("changed")).alias("same"))).alias(
                    "best"
                )
            )
            .select(
                "row_id",
                "item_id",
                "best.coverage",
                (~F.col("best.same")).alias("reparameterised"),
            )
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, leak count `n_items` and top item by coverage."""
    sort_key = F.struct("coverage", F.bitwise_not("item_id"))
    leaks = (
        find_leaks(docs, benchmark, **options)
        .groupBy("row_id")
        .agg(
            F.count("*").alias("n_items"),
            F.max_by(
                F.struct("item_id", "coverage", "reparameterised"), sort_key
            ).alias("best"),
        )
    )
    return (
        docs.select(row_id().alias("row_id"), "doc_id")
        .join(leaks, "row_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.*",
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Drop contaminated rows from `docs`, leaving the remaining rows unchanged."""
    return anti_join_ids(
        docs, find_leaks(docs, benchmark, **options).select("row_id"), row_id()
    )


def _build_item_windows(items: DataFrame, width: int) -> DataFrame:
    """Return each item's full-width windows, or the whole item if it is shorter than `width`."""
    windows = _extract_windows(items, width, range(1, width))
    return windows.where(F.col("length") == F.least("n_tokens", F.lit(width)))


def _extract_windows(
    rows: DataFrame,
    width: int,
    short_lengths: Collection[int],
    key_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract template windows from (`id`, `variant`, `text`) rows, optionally filtered by key.

    Windows of `short_lengths` always keep their operators; otherwise "2 + 2" would match "2, 2".
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            tokens = tokenize(block["text"])
            for reading, (slot_kinds, keep_operators) in enumerate(READINGS):
                template = as_template(tokens, slot_kinds, keep_operators)
                for length in (width, *short_lengths) if keep_operators else (width,):
                    windows = template_windows(template, length, min(length, width / 2))
                    if key_filter is not None:
                        mask = may_contain(key_filter.value, windows.keys)
                        windows = Windows(
                            windows.tokens, windows.starts[mask], windows.keys[mask]
                        )
                    yield _build_window_batch(block, windows, length, reading)

    return rows.mapInArrow(
        process_partition,
        "id long, variant long, reading long, key long, position long, n_tokens long, "
        "length long, slots array<struct<kind: byte, value: long>>",
    )


def _build_window_batch(
    block: pa.RecordBatch, windows: Windows, width: int, reading: int
) -> pa.RecordBatch:
    tokens, starts, keys = windows
    n_tokens = np.bincount(tokens.rows, minlength=len(block))
    rows = tokens.rows[starts]
    token_indices = starts[:, None] + np.arange(width)
    is_slot = tokens.kinds[token_indices] != LITERAL
    slot_indices = token_indices[is_slot]
    slots = pa.StructArray.from_arrays(
        [tokens.kinds[slot_indices], tokens.values[slot_indices].view(np.int64)],
        ["kind", "value"],
    )
    return pa.record_batch(
        {
            "id": block["id"].take(rows),
            "variant": block["variant"].take(rows),
            "reading": np.full(len(rows), reading),
            "key": keys.view(np.int64),
            "position": starts - lengths_to_offsets(n_tokens)[rows],
            "n_tokens": n_tokens[rows],
            "length": np.full(len(rows), width),
            "slots": pa.ListArray.from_arrays(
                lengths_to_offsets(is_slot.sum(axis=1)), slots
            ),
        }
    )


def _flag_boilerplate(
    windows: DataFrame,
    width: int,
    passage_tokens: int,
    item_share: float,
    materializer: Materializer,
) -> DataFrame:
    """Flag each item's most frequent windows as boilerplate in the `stock` column.

    Windows are flagged only while their cumulative coverage stays below both leak thresholds.
    """
    windows = materializer(windows)
    repeated_keys = materializer(
        windows.groupBy("reading", "key").count().where("count > 1")
    )
    item_spec = Window.partitionBy("id", "variant", "reading")
    # More than `passage_tokens` windows always cover a passage, so the frame can be bounded there.
    frequency_spec = item_spec.orderBy(F.desc("count"), "position").rowsBetween(
        -passage_tokens, 0
    )
    n_covered = F.size(_covered_positions(F.col("commoner"), width))
    below_thresholds = (n_covered < passage_tokens) & (
        n_covered / F.col("n_tokens") < item_share
    )
    return materializer(
        windows.join(repeated_keys, ["reading", "key"], "left")
        .withColumn("commoner", F.collect_list("position").over(frequency_spec))
        .select(
            *windows.columns, (F.isnotnull("count") & below_thresholds).alias("stock")
        )
    )


def _matches(
    doc_windows: DataFrame, item_windows: DataFrame, materializer: Materializer
) -> DataFrame:
    """Join document and item windows on `reading` and `key`, keeping pairs that may form a leak.

    The first join uses one row per boilerplate key and reading, with a null `item`. Those hits are
    then expanded only for document-item pairs that also share a non-boilerplate window.
    """
    occurrence = F.struct("id", "variant", "position", "n_tokens", "slots")
    distinctive, boilerplate = (
        item_windows.where(predicate).select("reading", "key", occurrence.alias("item"))
        for predicate in ("NOT stock", "stock")
    )
    index = materializer(
        distinctive.unionByName(
            boilerplate.drop("item").distinct(), allowMissingColumns=True
        )
    )
    hits = materializer(
        doc_windows.select("reading", "key", occurrence.alias("doc")).join(
            index, ["reading", "key"]
        )
    )
    direct_hits = hits.where("item IS NOT NULL")
    deferred_hits = hits.where("item IS NULL").drop("item")
    doc_key = F.col("doc.id")
    item_key = F.struct("item.id", "item.variant")
    candidate_pairs = direct_hits.select(
        "reading", doc_key.alias("holder"), item_key.alias("source")
    ).distinct()
    candidate_windows = candidate_pairs.join(
        boilerplate.withColumn("source", item_key), ["reading", "source"]
    )
    resolved_hits = candidate_windows.join(
        deferred_hits.withColumn("holder", doc_key), ["reading", "key", "holder"]
    )
    return direct_hits.unionByName(resolved_hits.drop("holder", "source"))


def _covered_positions(starts: Column, width: int) -> Column:
    """Return the distinct token positions covered by the windows beginning at `starts`."""
    spans = F.transform(starts, lambda start: F.sequence(start, start + width - 1))
    return F.array_distinct(F.flatten(spans))


def _build_alignments(matches: DataFrame, width: int) -> DataFrame:
    """Group matches into alignments with their `covered` item positions and slot `bindings`."""

    def build_binding(item_slot: Column, doc_slot: Column) -> Column:
        return F.struct(
            item_slot.kind.alias("kind"),
            item_slot.value.alias("old"),
            doc_slot.value.alias("new"),
        )

    bindings = F.collect_set(F.zip_with("item.slots", "doc.slots", build_binding))
    return matches.groupBy(
        F.col("doc.id").alias("row_id"),
        F.col("doc.variant").alias("doc_variant"),
        F.col("item.id").alias("item_id"),
        F.col("item.variant").alias("item_variant"),
        F.col("item.n_tokens").alias("n_tokens"),
        "reading",
        (F.col("doc.position") - F.col("item.position")).alias("offset"),
    ).agg(
        _covered_positions(F.collect_set("item.position"), width).alias("covered"),
        F.array_distinct(F.flatten(bindings)).alias("bindings"),
    )


def _bindings_are_consistent(bindings: Column) -> Column:
    """Check that the distinct bindings map each item unit to one unit, and names one-to-one."""

    def has_unique_values(kind: int, side: str) -> Column:
        values = F.filter(bindings, lambda slot: slot.kind == kind)[side]
        return F.size(F.array_distinct(values)) == F.size(values)

    return (
        has_unique_values(UNIT, "old")
        & has_unique_values(NAME, "old")
        & has_unique_values(NAME, "new")
    )
