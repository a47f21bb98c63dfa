"""Split large JSON export documents at order boundaries so they can be parsed in parallel.

Valid split points depend on all the preceding text. Each block of a document therefore first
computes its parser state transition (quotes and brackets) for two cases: starting outside a string
and starting inside one. A sequential scan of these small summaries gives each block its initial
state, and the blocks then find their split points in parallel. Wrapping a piece in its `opening`
and `closing` yields a document with the same structure as the original, which is valid if and only
if all its pieces are.
"""

import re
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Documents up to this size are parsed whole; larger ones in pieces of about a quarter of this size.
LARGE_BYTES = 16 << 20

# Delimiter on which multi-row documents were split. Valid JSON never ends with this character.
JOINT = "{"

# Text this long with no split point is treated as corrupt and force-split so it still fits in a row.
_HOPELESS_BYTES = 1 << 30

_DOCUMENT = ["export_id", "file_name"]
_ORDERS_KEY = re.compile(rb'(?:\A|[{,])\s*"orders"\s*:\s*\Z')
_BETWEEN_OBJECTS = re.compile(rb"\}\s*(,)\s*\{")
_EFFECT = "STRUCT<quoted: BOOLEAN, closed: BIGINT, opened: BIGINT, outermost: STRING>"
_ARROW_EFFECT = pa.struct(
    {
        "quoted": pa.bool_(),
        "closed": pa.int64(),
        "opened": pa.int64(),
        "outermost": pa.string(),
    }
)


class _Envelope(NamedTuple):
    """The JSON prefix and suffix that wrap the orders."""

    opening: str
    closing: str


# Envelopes keyed by the outermost open brackets; "o" is the bracket that opens the "orders" array.
_FRAMES = {"[": _Envelope("[", "]"), "{o": _Envelope('{"orders":[', "]}")}


def split_into_pieces(documents: DataFrame) -> DataFrame:
    """Return one row per `piece`, with its text in `body` and its `opening` and `closing`.

    A document is identified by `export_id` and `file_name` and has `large_size` bytes. It may span
    several rows, ordered by `part`. Its other columns are taken from its first row.
    """
    passthrough_cols = [
        name for name in documents.columns if name not in ("body", *_DOCUMENT)
    ]
    order = [*{"part"}.intersection(documents.columns), "_offset"]
    blocks = materialize(
        _split_into_blocks(documents).withColumn(
            "_block", F.monotonically_increasing_id()
        )
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def join_block_text(metadata: DataFrame) -> DataFrame:
        return blocks.repartition(num_partitions, "_block").join(
            metadata.hint("shuffle_hash"), "_block"
        )

    split_points = _find_split_points(
        join_block_text(_starts(blocks, order)), [*_DOCUMENT, "_block", "_start"]
    )

    def build_fragment(
        piece_offset: int, opening: Column, body: Column, closing: Column
    ) -> Column:
        fields = opening.alias("opening"), body.alias("body"), closing.alias("closing")
        return F.struct((F.col("_piece") + piece_offset).alias("piece"), *fields)

    # Only the document size shows whether the last block's trailing delimiter is original text.
    length = F.least(
        F.octet_length("body"), F.col("large_size") - F.col("_start")
    ).cast("int")
    split_point, empty = F.col("_cut"), F.lit("")
    head_text = F.substr("body", F.lit(1), F.coalesce(split_point, length))
    head = build_fragment(0, empty, head_text, F.col("_closing"))
    tail = build_fragment(
        1,
        F.col("_opening"),
        F.substr("body", split_point + 1, length - split_point),
        empty,
    )
    fragments = F.when(split_point.isNull(), F.array(head)).otherwise(
        F.array(head, tail)
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("_start", "body")))
    return (
        join_block_text(_with_piece_numbers(split_points))
        .select(*_DOCUMENT, *passthrough_cols, "_start", F.inline(fragments))
        .repartition(num_partitions, *_DOCUMENT, "piece")
        .groupBy(*_DOCUMENT, "piece")
        .agg(
            *(F.min_by(name, "_start").alias(name) for name in passthrough_cols),
            F.max("opening").alias("opening"),
            F.array_join(sorted_fragments["body"].cast("array<string>"), "").alias(
                "body"
            ),
            F.max("closing").alias("closing"),
        )
    )


def piece_as_document() -> Column:
    """Wrap a piece as a standalone document, dropping the leading comma of all but the first."""
    body = F.substr("body", F.when(F.col("piece") == 0, 1).otherwise(2))
    return F.concat("opening", body, "closing")


def _split_into_blocks(documents: DataFrame) -> DataFrame:
    """Split text into delimiter-terminated blocks, with their state transitions in `_effects`."""
    block_bytes = LARGE_BYTES // 4
    delimiter = JOINT.encode()

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_row, text in _iter_document_chunks(batches):
            passthrough = dict(zip(first_row.column_names, first_row.columns))
            start = 0
            while start < len(text):
                stop = text.find(delimiter, start + block_bytes) + 1 or len(text)
                body = text[start:stop]
                transitions = pa.array([_effects(body)], pa.list_(_ARROW_EFFECT))
                new_columns = {
                    "_offset": [start],
                    "body": [body],
                    "_effects": transitions,
                }
                yield pa.record_batch(passthrough | new_columns)
                start = stop

    passthrough_ddl = documents.drop("body").schema.toDDL()
    schema = (
        f"{passthrough_ddl}, _offset BIGINT, body BINARY, _effects ARRAY<{_EFFECT}>"
    )
    return documents.withColumn("body", F.col("body").cast("binary")).mapInArrow(
        generate_blocks, schema
    )


def _starts(blocks: DataFrame, order: list[str]) -> DataFrame:
    """Compute each block's document offset and initial parser state without parsing its text."""

    def propagate_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        for batch in batches:
            start_states = []
            for block in batch.to_pylist():
                if current_key != (document_key := itemgetter(*_DOCUMENT)(block)):
                    current_key = document_key
                    start = 0
                    quoted = False
                    depth = 0
                    outermost = ""
                state = {"_quoted": quoted, "_depth": depth, "_outermost": outermost}
                start_states.append(
                    {"_block": block["_block"], "_start": start} | state
                )
                transition = block["_effects"][quoted]
                start = start + block["size"]
                quoted = transition["quoted"]
                remaining_depth = max(depth - transition["closed"], 0)
                outermost = (outermost[:remaining_depth] + transition["outermost"])[:2]
                depth = remaining_depth + transition["opened"]
            yield pa.RecordBatch.from_pylist(start_states)

    size = F.octet_length("body").alias("size")
    schema = "_block BIGINT, _start BIGINT, _quoted BOOLEAN, _depth BIGINT, _outermost STRING"
    return (
        blocks.select(*_DOCUMENT, *order, "_block", "_effects", size)
        .repartition(*_DOCUMENT)
        .sortWithinPartitions(*_DOCUMENT, *order)
        .mapInArrow(propagate_state, schema)
    )


def _find_split_points(blocks: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Return each block's `passthrough_cols`, split point (`_cut`, null if none) and envelope."""

    def find_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = (batch.slice(row, 1).to_pylist()[0] for row in range(len(batch)))
            split_points, openings, closings = zip(
                *map(_find_first_split_point, blocks)
            )
            new_columns = {"_opening": list(openings), "_closing": list(closings)}
            passthrough = {name: batch[name] for name in passthrough_cols}
            yield pa.record_batch(
                passthrough | {"_cut": pa.array(split_points, pa.int32())} | new_columns
            )

    schema = f"{blocks.select(passthrough_cols).schema.toDDL()}, _cut INT, _opening STRING, _closing STRING"
    return blocks.select(
        *passthrough_cols, "body", "_quoted", "_depth", "_outermost"
    ).mapInArrow(find_splits, schema)


def _with_piece_numbers(split_points: DataFrame) -> DataFrame:
    """Add the `_piece` in which each block starts.

    Forces a split at the start of a block after `_HOPELESS_BYTES` without a split point.
    """
    document_window = Window.partitionBy(*_DOCUMENT).orderBy("_start")
    preceding_window = document_window.rowsBetween(Window.unboundedPreceding, -1)
    last_split = F.zeroifnull(
        F.max(F.col("_start") + F.col("_cut")).over(preceding_window)
    )
    force_split = F.col("_overdue") > F.lag("_overdue").over(document_window)
    return (
        split_points.withColumn(
            "_overdue", F.floor((F.col("_start") - last_split) / _HOPELESS_BYTES)
        )
        .withColumn("_cut", F.coalesce("_cut", F.when(force_split, 0)))
        .withColumn("_piece", F.count("_cut").over(preceding_window).cast("int"))
        .drop(*_DOCUMENT, "_overdue")
    )


def _find_first_split_point(block: dict) -> tuple[int | None, str, str]:
    """Return the offset of the first comma between orders, with the opening and closing to use."""
    text = block["body"]
    positions, deltas, quoted, _ = _brackets(text)
    positions = positions[quoted == block["_quoted"]]
    deltas = deltas[quoted == block["_quoted"]]
    depths = block["_depth"] + np.cumsum(deltas)
    outermost = block["_outermost"]
    for index in np.flatnonzero((depths == 1) | (depths == 2)):
        if deltas[index] > 0:
            outermost = outermost[: depths[index] - 1] + _classify_opening_bracket(
                text, positions, index
            )
        elif envelope := _FRAMES.get(outermost[: depths[index]]):
            if boundary := _BETWEEN_OBJECTS.match(text, positions[index]):
                return boundary.start(1), envelope.opening, envelope.closing
    return None, "", ""


def _effects(text: bytes) -> list[dict]:
    """Return a block's parser state transitions when starting outside and inside a string.

    Each records whether the block ends inside a string (`quoted`), how many earlier brackets it
    closes (`closed`), how many new ones it leaves open (`opened`), and the two `outermost` of those.
    """
    all_positions, all_deltas, quoted, has_odd_quotes = _brackets(text)
    transitions = []
    for starts_in_string in (False, True):
        positions = all_positions[quoted == starts_in_string]
        depths = np.append(0, np.cumsum(all_deltas[quoted == starts_in_string]))
        min_depth, final_depth = int(depths.min()), int(depths[-1])
        unclosed = (
            np.flatnonzero(depths == depth)[-1]
            for depth in range(min_depth, final_depth)[:2]
        )
        outermost = "".join(
            _classify_opening_bracket(text, positions, index) for index in unclosed
        )
        brackets = {
            "closed": -min_depth,
            "opened": final_depth - min_depth,
            "outermost": outermost,
        }
        transitions.append({"quoted": starts_in_string != has_odd_quotes} | brackets)
    return transitions


def _brackets(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Return each bracket's offset, depth delta and preceding quote parity, plus overall parity."""
    data = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    is_opening = (data == ord("[")) | (data == ord("{"))
    positions = np.flatnonzero(is_opening | (data == ord("]")) | (data == ord("}")))
    quote_positions = np.flatnonzero(data == ord('"'))
    quoted = np.searchsorted(quote_positions, positions) % 2 == 1
    return (
        positions,
        np.where(is_opening[positions], 1, -1),
        quoted,
        len(quote_positions) % 2 == 1,
    )


def _classify_opening_bracket(text: bytes, positions: np.ndarray, index: int) -> str:
    bracket = chr(text[positions[index]])
    preceding_text = text[positions[index - 1] if index else 0 : positions[index]]
    return "o" if bracket == "[" and _ORDERS_KEY.search(preceding_text) else bracket


def _iter_document_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bytes]]:
    """Yield each document's first row and joined text per batch, with `JOINT` after every row."""
    for batch in batches:
        columns = (
            batch[name].to_pylist() for name in ("export_id", "file_name", "body")
        )
        start = 0
        for _, rows in groupby(zip(*columns), itemgetter(0, 1)):
            bodies = [body for _, _, body in rows]
            yield batch.drop_columns("body").slice(start, 1), JOINT.encode().join(
                [*bodies, b""]
            )
            start += len(bodies)
