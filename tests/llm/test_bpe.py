import hashlib
import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from ordermart.llm import bpe, queries
from tests.llm.corpus import TextGenerator, documents, with_conflicting_columns
from tests.support import frame, sort_rows, collect_tuples

# Fragments that are randomly concatenated to produce tokenizer edge cases.
TEXT_FRAGMENTS = [
    *[
        "the",
        "Don't",
        "WE'LL",
        "aaaa",
        "a",
        "2024",
        "...",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ],
    *[
        "<|startoftext|>",
        "</w>",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "e\u0301",
        "\u0301",
        "漢字",
        "한",
        "😀",
        "½",
        "\0",
    ],
    *["  ", "\n\n", "\r\n", *"  \n\t\xa0\x85\x1c ​﻿"],
]


def get_vocabulary_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def get_reference_encodings(path, texts):
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [(ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in encoded]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_and_decoded_text_match_tokenizers_library(spark, monkeypatch, name):
    monkeypatch.setattr(bpe, "INDEX_BLOCK_BYTES", 60_000)
    monkeypatch.setattr(bpe, "OUTPUT_BLOCK_BYTES", 9_000)
    rng = random.Random(1)
    path = get_vocabulary_path(name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(2000)
    ]
    texts += [
        None,
        "",
        " ",
        "a" * 100_001,
        "ab" * 50_000,
        TextGenerator(1).text(10_000),
    ]
    encoded_df = bpe.encode(
        documents(spark, texts), bpe.load_vocabulary(path), with_decoded=True
    )
    assert [
        row[1:] for row in sorted(collect_tuples(encoded_df))
    ] == get_reference_encodings(path, texts)


def test_edge_case_rows_round_trip_exactly(spark):
    vocabulary = bpe.load_vocabulary(get_vocabulary_path("byte_bpe_50k.json"))
    rows = [(None, " Grüße,\n\n 漢字 😀 "), (1, "twice"), (1, "twice"), (2, "")]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    )
    assert sort_rows(collect_tuples(bpe.decode(encoded_df, vocabulary))) == sort_rows(
        rows
    )


def test_handles_blank_text_empty_input_and_unknown_token_ids(spark):
    vocabulary = queries.load_word_vocabulary()
    assert (
        collect_tuples(
            bpe.encode(documents(spark, [None, " "]), vocabulary), "token_ids"
        )
        == [([],)] * 2
    )
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()
    rows = [(1, None), (2, [None, -1, 64, 10**6])]
    encoded_df = frame(spark, "doc_id LONG, token_ids ARRAY<INT>", rows)
    assert collect_tuples(bpe.decode(encoded_df, vocabulary)) == [(1, ""), (2, "a")]


def test_load_vocabulary_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(
        Path(get_vocabulary_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    spec["pre_tokenizer"] = {"type": "Whitespace"}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(str(tmp_path / "other.json"))


def test_token_digests_query_matches_reference_for_every_document(spark, data_root):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = str(data_root / "sf0.01")
    docs = dict(
        sorted(
            collect_tuples(
                queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
            )
        )
    )
    encodings = get_reference_encodings(
        get_vocabulary_path(queries.VOCABULARY_FILE), docs.values()
    )
    assert sorted(collect_tuples(queries.token_digests(spark, data_dir))) == [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, (ids, text) in zip(docs, encodings)
    ]
