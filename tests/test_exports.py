"""Tests for reading JSON exports. The malformed documents are synthetic."""

import gzip
import json

import pytest
from pyspark import TaskContext

from ordermart.operators import export_pieces, exports, quality
from ordermart.sources.export_files import read_documents
from tests import awkward, sample_orders
from tests.support import (
    assert_same_rows,
    at,
    frame,
    sort_rows,
    settings,
    collect_tuples,
    write_export,
)


def documents(spark, *bodies):
    texts = [b if b is None or isinstance(b, str) else json.dumps(b) for b in bodies]
    rows = [
        (export_id, f"{export_id}.json", body) for export_id, body in enumerate(texts)
    ]
    return frame(spark, "export_id BIGINT, file_name STRING, body STRING", rows)


def parse_and_validate(spark, *bodies):
    return exports.validate(exports.parse(documents(spark, *bodies)))


def parse_priced_lines(spark, *orders):
    return exports.priced_lines(
        exports.orders(exports.parse(documents(spark, list(orders))))
    )


def test_only_well_formed_arrays_of_objects_are_readable(spark):
    expected_shapes = {
        "[]": "array",
        ' \n[{"customer": "text", "lines": {}}]\n': "array",
        '[{"id": "a", "id": "b"}]': "array",
        '{"orders": []}': "envelope",
        **dict.fromkeys([None, "", "[{}", '{"orders": [{}]', "[{},]"]),
        **dict.fromkeys(["[] x", "[][]", "[]]", "[],0"]),
        **dict.fromkeys(
            ["[null]", "[[]]", "{}", '{"Orders": []}', "[{'id': 1}]", '"[]"']
        ),
    }
    actual = collect_tuples(
        parse_and_validate(spark, *expected_shapes), "shape", "verdict"
    )
    assert actual == [
        (shape, "accepted" if shape else "unreadable")
        for shape in expected_shapes.values()
    ]


def test_invalid_amount_rejects_document_even_in_unused_line_array(spark):
    valid = [3, -2.5, 1e2, "3.5", "", None]
    invalid = ["x", "1,5", "3 pcs", "NaN", " ", True, [], {}]
    bodies = [
        [{}, {"lines": [{}], "line_items": [{"discount_pct": v}]}]
        for v in valid + invalid
    ]
    verdicts = collect_tuples(
        parse_and_validate(spark, *bodies), "verdict", "order_count"
    )
    assert verdicts == [("accepted", 2)] * len(valid) + [("bad_amount", 2)] * len(
        invalid
    )


def test_record_count_mismatch_is_reported_but_accepted(spark):
    bodies = [
        {"export_metadata": {"record_count": n}, "orders": [{}]} for n in (1, 2, None)
    ]
    actual = collect_tuples(
        parse_and_validate(spark, *bodies), "verdict", "count_matches"
    )
    assert actual == [("accepted", True), ("accepted", False), ("accepted", None)]


def test_missing_and_empty_fields_fall_back_to_aliases(spark):
    aliased = {
        "order_id": "",
        "id": "A",
        "created_at": "2024-01-02",
        "customer_id": "C",
    }
    canonical = {
        **aliased,
        "order_id": "B",
        "order_date": "soon",
        "customer": {"customer_id": "D"},
    }
    headers_df = exports.orders(
        exports.parse(documents(spark, [aliased, canonical, {"id": ""}]))
    )
    columns = ("order_id", "customer_id", "order_date", "currency", "shipping_cost")
    assert collect_tuples(headers_df, *columns) == [
        ("A", "C", at("2024-01-02"), "USD", 0),
        ("B", "D", None, "USD", 0),
        ("", None, None, "USD", 0),
    ]


def test_uses_only_first_non_empty_line_array(spark):
    order = {
        "lines": [],
        "order_lines": [{"product_id": "A"}],
        "line_items": [{"product_id": "B"}],
    }
    assert collect_tuples(
        parse_priced_lines(spark, order, {"line_items": None}), "product_id"
    ) == [("A",)]


def test_quantity_defaults_to_one_for_numeric_zero_but_not_string_zero(spark):
    lines = [{"quantity": q} for q in (0, 0.0, None, "", "0", -2, 1.5, "3")] + [
        {},
        None,
    ]
    actual = collect_tuples(parse_priced_lines(spark, {"lines": lines}), "quantity")
    assert [quantity for (quantity,) in actual] == [1, 1, 1, 1, 0, -2, 1.5, 3, 1, 1]


def test_falls_back_to_local_price_only_when_unit_price_is_absent(spark):
    prices = [
        {},
        {"unit_price": None},
        {"unit_price": ""},
        {"unit_price": 0},
        {"unit_price": "2"},
    ]
    items = [{"product_id": "P", "unit_price_local": 7, **price} for price in prices]
    lines_df = parse_priced_lines(spark, {"lines": items})
    assert [price for (price,) in collect_tuples(lines_df, "unit_price_local")] == [
        7,
        0,
        0,
        0,
        2,
    ]
    message = "Missing price for product P in order None"
    issues_df = quality.line_issues(lines_df, ["line_pos"])
    assert collect_tuples(issues_df, "line_pos", "detail") == [
        (0, message),
        (1, message),
    ]


def test_discounts_have_no_range_check(spark):
    lines = [
        {"unit_price": 10, "discount_pct": discount}
        for discount in (None, 100, 150, 2000)
    ]
    actual = collect_tuples(
        parse_priced_lines(spark, {"lines": lines}), "line_revenue_local"
    )
    assert actual == [(10,), (0,), (-5,), (-190,)]


def test_preserves_amounts_of_extreme_magnitude_and_precision(spark):
    revenue_by_line = {
        (1, 12_000_000_000, 0): 12_000_000_000,
        (100_000_000, 2, 0): 200_000_000,
        (1, 10, 10_000): -990,
        (0.0000004, 500, 0): 0.0002,
        (1_000_000, "0.0012345678", 0): 1234.5678,
        (3, 1e40, 50): 1.5e40,
        (1e-30, 2, 0): 2e-30,
        (3, 19.99, 10): 53.973,
    }
    lines = [
        dict(zip(("quantity", "unit_price", "discount_pct"), line))
        for line in revenue_by_line
    ]
    priced_df = parse_priced_lines(
        spark, {"shipping_cost": 1e12, "currency": "EUR", "lines": lines}
    )
    actual = collect_tuples(
        priced_df, "line_revenue_local", "line_revenue_usd", "shipping_cost_usd"
    )
    expected = [(local, local * 1.08, 1.08e12) for local in revenue_by_line.values()]
    assert actual == [pytest.approx(amounts, rel=1e-15, abs=0) for amounts in expected]
    assert actual[-1][:2] == (53.973, 58.29084)


def test_chunked_parsing_matches_whole_document_parsing(spark, tmp_path, monkeypatch):
    edge_cases = [{"id": '}, {"\\', "orders": [{}, {}]}, {"id": "é]}"}] * 3
    bodies = [
        document["body"] or "" for document in awkward.tables(seed=1)["order_exports"]
    ]
    bodies += [
        json.dumps(
            {
                "other": edge_cases,
                'x"orders': edge_cases,
                "orders": edge_cases,
                "last": edge_cases,
            }
        )
    ]
    bodies += [json.dumps(edge_cases) + suffix for suffix in ("", "{", ",{}]")] + [
        "[{},{},,{},{}]" * 2
    ]
    for export_id, body in enumerate(bodies):
        write_export(tmp_path, f"{export_id}.json", body)

    def parse_and_collect(documents_df):
        parsed_df = exports.parse(documents_df)
        lines_df = exports.priced_lines(exports.orders(parsed_df))
        rejected_bodies = {}
        chunks = collect_tuples(
            exports.rejected(parsed_df), "export_id", "piece", "body"
        )
        for export_id, _, body in sorted(chunks):
            rejected_bodies[export_id] = rejected_bodies.get(export_id, "") + body
        assert rejected_bodies == {
            export_id: bodies[export_id] for export_id in rejected_bodies
        }
        return (
            exports.validate(parsed_df).toArrow(),
            exports.orders(parsed_df)
            .select("export_id", "order_pos", "order_id")
            .toArrow(),
            lines_df.select(
                "export_id", "order_pos", "line_pos", "line_revenue_usd"
            ).toArrow(),
        )

    unchunked_results = parse_and_collect(documents(spark, *bodies))
    monkeypatch.setattr(export_pieces, "LARGE_BYTES", 8)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        for documents_df in (
            documents(spark, *bodies),
            read_documents(spark, str(tmp_path)),
        ):
            for actual, expected in zip(
                parse_and_collect(documents_df), unchunked_results, strict=True
            ):
                assert_same_rows(actual, expected)


def test_large_file_scan_is_distributed_across_tasks(spark, tmp_path, monkeypatch):
    orders = [{"id": f'{i}}}, {{"\\', "lines": [{}, {}]} for i in range(600)]
    body = json.dumps({"other": orders[:100], "orders": orders})
    path = write_export(tmp_path, "1.json", body)
    trace_dir = tmp_path / "traces"
    trace_dir.mkdir()
    original_brackets = export_pieces._brackets

    def trace_brackets(text):
        with open(trace_dir / str(TaskContext.get().taskAttemptId()), "ab") as trace:
            trace.write(text)
        return original_brackets(text)

    monkeypatch.setattr(export_pieces, "_brackets", trace_brackets)
    monkeypatch.setattr(export_pieces, "LARGE_BYTES", 2_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        chunks_df = export_pieces.split_into_pieces(read_documents(spark, path))
        chunks = sorted(
            collect_tuples(
                chunks_df.select("piece", "body", export_pieces.piece_as_document())
            )
        )
    assert "".join(text for _, text, _ in chunks) == body and len(chunks) > 20
    assert [
        order for *_, document in chunks for order in json.loads(document)["orders"]
    ] == orders
    assert max(trace.stat().st_size for trace in trace_dir.iterdir()) < len(body) / 2


def test_all_file_formats_produce_same_lines(spark, tmp_path):
    orders = sample_orders.build_export_orders()
    write_export(tmp_path, "1_array.json", json.dumps(orders, indent=2))
    write_export(tmp_path, "2_envelope.json", {"unknown": 1, "orders": orders})
    jsonl = "\n\n".join(map(json.dumps, orders))
    write_export(tmp_path, "3_lines.jsonl", jsonl)
    (tmp_path / "4_packed.jsonl.gz").write_bytes(gzip.compress(jsonl.encode()))
    write_export(tmp_path, "5_notes.txt", "not an export")
    parsed_df = exports.parse(read_documents(spark, str(tmp_path)))
    lines_df = exports.priced_lines(exports.orders(parsed_df))
    actual = collect_tuples(
        lines_df, "export_id", "order_id", "line_pos", "line_revenue_usd"
    )
    reference_rows = [row[1:] for row in actual if row[0] == 1]
    assert len(reference_rows) == 20
    assert sorted(actual) == [
        (export_id, *row)
        for export_id in (1, 2, 3, 4)
        for row in sorted(reference_rows)
    ]


def test_every_file_gets_a_validation_result(spark, tmp_path):
    expected = [
        (-1, "-1_orders.json", "accepted"),
        (5, "monday/5_orders.json", "accepted"),
        (5, "tuesday/5_orders.json", "unreadable"),
        (6, "orders_2022-01-01_0000006.json", "accepted"),
        (7, "7_no text+100%.json", "unreadable"),
        (8, "8_ünï+100% ok.json", "accepted"),
        (9, "9_latin1.json", "unreadable"),
        (None, "notes.txt", "unreadable"),
        (None, "unnumbered.json", "accepted"),
    ]
    for _, name, verdict in expected:
        path = tmp_path / name
        write_export(path.parent, path.name, "[]" if verdict == "accepted" else "")
    (tmp_path / "9_latin1.json").write_bytes(b'[{"id": "\xe9"}]')
    (tmp_path / "notes.txt").write_text("[]")
    parsed_df = exports.parse(read_documents(spark, str(tmp_path)))
    assert sort_rows(
        collect_tuples(parsed_df.select("export_id", "file_name", "verdict"))
    ) == [
        (export_id, str(tmp_path / name), verdict)
        for export_id, name, verdict in expected
    ]


def test_missing_path_or_unsupported_file_type_raises(spark, tmp_path):
    for path in (str(tmp_path / "nowhere"), write_export(tmp_path, "orders.txt", "[]")):
        with pytest.raises(FileNotFoundError):
            read_documents(spark, path)
