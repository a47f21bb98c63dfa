"""Byte-pair encoding and decoding with a pretrained vocabulary, using a pair occurrence index.

Each task reads its partition in large blocks and concatenates each block's distinct words. The
index maps each mergeable pair to its positions in that array. Merges are applied in ascending
rank order, each to all its positions at once, and only pairs adjacent to a merge are reindexed.

The vocabulary is a byte-level `tokenizer.json`. The `tokenizers` package runs the normalizer and
pre-tokenizer that the file declares, since their Unicode tables are part of the format. Merging
and decoding are implemented in this module.
"""

import heapq
import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm.blocks import (
    lengths_to_offsets,
    release_memory,
    run_starts,
    iter_text_blocks,
    text_bytes,
)
from ordermart.llm.frames import select_texts

INDEX_BLOCK_BYTES = 12 << 20
OUTPUT_BLOCK_BYTES = 1 << 20

# Pre-tokenization and indexing use far more memory than their output, so they run in batches.
CHUNKS_AT_ONCE = 1 << 14
POSITIONS_AT_ONCE = 1 << 18

# Byte-level words use code points below this value; special token placeholders start here.
FIRST_SPECIAL = 0x200

# Sentinels in the symbol array: a word boundary, and a symbol merged into its neighbour.
BOUNDARY, MERGED = -1, -2


class Vocabulary(NamedTuple):
    """A tokenizer file parsed for use on executors, about the same size as the file."""

    splitter: str
    specials: list[str]
    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    merges: np.ndarray
    spellings: list[bytes]
    separator: bytes


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE `tokenizer.json`; raise `ValueError` for unsupported tokenizers."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer_spec(spec)
    token_to_id = spec["model"]["vocab"]
    word_suffix = spec["model"].get("end_of_word_suffix") or ""
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    char_to_byte = _byte_alphabet()

    def build_symbol_table(suffix: str) -> np.ndarray:
        table = np.full(FIRST_SPECIAL + len(special_tokens), BOUNDARY, np.int32)
        table[[ord(char) for char in char_to_byte]] = [
            token_to_id[char + suffix] for char in char_to_byte
        ]
        table[FIRST_SPECIAL:] = list(special_tokens.values())
        return table

    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]
    merges = np.array(
        [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
        np.int64,
    ).reshape(-1, 3)
    if len(set(merges[:, 2].tolist())) < len(merges):
        raise ValueError(
            "Ranks can be applied in order only if one merge makes each token."
        )
    token_bytes = [b""] * (max((token_to_id | special_tokens).values()) + 1)
    for token, token_id in (token_to_id | special_tokens).items():
        is_byte_level = spec["decoder"] and token not in special_tokens
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
        )
    pre_tokenizer_spec = spec | {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    separator = b"" if spec["decoder"] else b" "
    return Vocabulary(
        json.dumps(pre_tokenizer_spec),
        list(special_tokens),
        build_symbol_table(""),
        build_symbol_table(word_suffix),
        merges,
        token_bytes,
        separator,
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each full text, returning `doc_id`, `token_ids` and optionally the `decoded` text.

    No special tokens are added, but those already in a text map to their ids. A null or blank text
    has no tokens. Rows are encoded independently, so null and duplicate ids pass through. Other
    columns are ignored. No shuffle is required.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocab = Vocabulary(*broadcast_vocab.value)
        pre_tokenize = _make_pre_tokenizer(local_vocab)
        decode_tokens = _make_decoder(local_vocab)
        for block in iter_text_blocks(batches, INDEX_BLOCK_BYTES):
            chunks, chunk_codes = _distinct_chunks(block["text"])
            chunk_token_ids = _encode_chunks(chunks, pre_tokenize, local_vocab)
            row_offset = 0
            for rows in iter_text_blocks([block], OUTPUT_BLOCK_BYTES):
                token_ids = _expand_codes(
                    chunk_codes.slice(row_offset, len(rows)), chunk_token_ids
                )
                row_offset += len(rows)
                decoded = {"decoded": decode_tokens(token_ids)} if with_decoded else {}
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "token_ids": token_ids} | decoded
                )

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return select_texts(docs, F.col("doc_id").cast("long")).mapInArrow(
        encode_partition, schema
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, including special tokens. Return `doc_id` and `decoded`.

    Tokens are joined with spaces if the tokenizer has no decoder. Null and unknown ids are
    skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_tokens = _make_decoder(Vocabulary(*broadcast_vocab.value))
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": decode_tokens(batch["token_ids"]),
                }
            )

    valid_ids = F.filter(
        "token_ids", lambda token_id: token_id.between(0, len(vocabulary.spellings) - 1)
    )
    token_ids = F.coalesce(valid_ids, F.array()).cast("array<int>").alias("token_ids")
    tokens_df = encoded_df.select(F.col("doc_id").cast("long"), token_ids)
    return tokens_df.mapInArrow(decode_partition, "doc_id long, decoded string")


class PairIndex:
    """A doubly linked list of symbols, with an index from each active rank to its pair positions.

    Entries invalidated by an adjacent merge stay in the index and are filtered out on use.
    """

    def __init__(self, symbols: np.ndarray, merges: np.ndarray):
        self.symbols, self.merges = symbols, merges
        self.after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self.before = self.after - 2
        pair_keys = merges[:, 0] << 32 | merges[:, 1]
        self.ranks = np.argsort(pair_keys)
        self.pairs = np.append(pair_keys[self.ranks], np.iinfo(np.int64).max)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, len(symbols) - 1, POSITIONS_AT_ONCE):
            stop = min(start + POSITIONS_AT_ONCE, len(symbols) - 1)
            self._index(np.arange(start, stop, dtype=np.int32))

    def merge_all(self) -> np.ndarray:
        """Apply all matching merges in ascending rank order and return the remaining symbols."""
        symbols = self.symbols
        next_pos = self.after
        prev_pos = self.before
        while self.active:
            rank = heapq.heappop(self.active)
            left_id, right_id, merged_id = self.merges[rank].tolist()
            positions = np.concatenate(self.positions.pop(rank))
            positions = positions[
                (symbols[positions] == left_id)
                & (symbols[next_pos[positions]] == right_id)
            ]
            if not len(positions):
                continue
            if left_id == right_id:
                positions = self._leftmost_of_overlapping(np.unique(positions))
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = merged_id, MERGED
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            self._index(np.concatenate([prev_pos[positions], positions]))
        return symbols[symbols != MERGED]

    def _index(self, positions: np.ndarray) -> None:
        pair_keys = (
            self.symbols[positions].astype(np.int64) << 32
            | self.symbols[self.after[positions]]
        )
        pair_indices = np.searchsorted(self.pairs, pair_keys)
        is_mergeable = self.pairs[pair_indices] == pair_keys
        entries = np.sort(
            self.ranks[pair_indices[is_mergeable]] << 32 | positions[is_mergeable]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = run_starts(ranks).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(positions[start:stop])

    def _leftmost_of_overlapping(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs from left to right in each run of identical symbols."""
        indices = np.arange(len(positions))
        overlaps_previous = np.concatenate(
            [[False], self.after[positions[:-1]] == positions[1:]]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]


def _distinct_chunks(block_texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Split texts at safe word boundaries. Return distinct chunks and each text's chunk codes."""
    data, text_offsets = text_bytes(block_texts)
    is_visible_ascii = (data > 32) & (data < 127)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_ascii[:-1] & ((data[1:] == 32) | (data[1:] == 10))
    is_boundary[:-2] |= (data[:-1] == 32) & is_visible_ascii[1:]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    encoded = chunks.dictionary_encode()
    return encoded.dictionary, pa.ListArray.from_arrays(
        np.searchsorted(chunk_offsets, text_offsets), encoded.indices
    )


def _encode_chunks(
    chunks: pa.Array, pre_tokenize: Callable[[str], list[str]], known: Vocabulary
) -> pa.ListArray:
    """Return the token ids for each chunk."""
    word_codes, code_points = _distinct_words(chunks, pre_tokenize)
    release_memory()
    symbols = known.inner_symbols[code_points]
    word_ends = np.flatnonzero(symbols == BOUNDARY)[1:] - 1
    symbols[word_ends] = known.final_symbols[code_points[word_ends]]
    merged = PairIndex(symbols, known.merges).merge_all()
    boundaries = np.flatnonzero(merged == BOUNDARY)
    word_token_ids = pa.ListArray.from_arrays(
        boundaries - np.arange(len(boundaries)), merged[merged != BOUNDARY]
    )
    return _expand_codes(word_codes, word_token_ids)


def _distinct_words(
    chunks: pa.Array, pre_tokenize: Callable[[str], list[str]]
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each chunk's word codes and the code points of the space-delimited distinct words."""
    word_lists = pa.concat_arrays(
        pa.array(
            map(pre_tokenize, chunks.slice(start, CHUNKS_AT_ONCE).to_pylist()),
            pa.list_(pa.string()),
        )
        for start in range(0, max(len(chunks), 1), CHUNKS_AT_ONCE)
    )
    words = word_lists.flatten().dictionary_encode()
    delimited_bytes, _ = text_bytes(
        pc.binary_join_element_wise(words.dictionary, "", " ")
    )
    code_points = np.frombuffer(
        f" {delimited_bytes.tobytes().decode()}".encode("utf-16-le"), np.uint16
    )
    return pa.ListArray.from_arrays(word_lists.offsets, words.indices), code_points


def _expand_codes(code_lists: pa.ListArray, dictionary: pa.ListArray) -> pa.ListArray:
    """Replace each code in `code_lists` with the elements of `dictionary[code]`."""
    expanded = dictionary.take(code_lists.flatten())
    offsets = code_lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        expanded.offsets.take(offsets - offsets[0]), expanded.values
    )


def _make_pre_tokenizer(known: Vocabulary) -> Callable[[str], list[str]]:
    """Build a byte-level pre-tokenizer that maps each special token to a placeholder character."""
    tokenizer = Tokenizer.from_str(known.splitter)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    placeholders = {
        token: chr(FIRST_SPECIAL + index) for index, token in enumerate(known.specials)
    }
    longest_first = sorted(placeholders, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )

    def split_text(text: str) -> list[str]:
        words = []
        for part in special_pattern.split(text):
            if part in placeholders:
                words.append(placeholders[part])
            else:
                words += [word for word, _ in pre_tokenize(normalize(part))]
        return words

    return split_text


def _make_decoder(known: Vocabulary) -> Callable[[pa.ListArray], pa.Array]:
    token_bytes = pa.array(known.spellings, pa.binary())

    def decode_tokens(token_ids: pa.ListArray) -> pa.Array:
        tokens = pa.ListArray.from_arrays(
            token_ids.offsets, token_bytes.take(token_ids.values)
        )
        joined = pc.binary_join(tokens, known.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    return decode_tokens


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable bytes represent themselves; others start at U+0100."""
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ["single_word", "lstrip", "rstrip"] + [
        "normalized"
    ] * bool(spec["normalizer"])
    if (
        model.get("type", "BPE") != "BPE"
        or any(model.get(option) for option in unsupported_model_options)
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizer files are supported.")
