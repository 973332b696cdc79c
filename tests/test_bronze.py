"""Test bronze landing and loading against Python's JSON parser. Passwords and malformed bodies are synthetic."""

import json
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse.bronze.landing import land_collections
from tallyhouse.bronze.loading import (
    ENTRIES,
    EmptyCollectionError,
    load_bronze_entries,
    load_bronze_users,
)
from tallyhouse.catalog import BRONZE_ENTRIES, BRONZE_USERS, SOURCE_DOCS
from tallyhouse.changes.history import entry_version_history
from tallyhouse.functions.documents import field_values, drop_json_fields
from tallyhouse.quality.profiles import document_field_drift
from tallyhouse.sources.warehouse import Warehouse
from tests.support import InputFolder, documents, make_df, sort_rows, collect_rows


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def read_valid_json_objects(folder: str, collection: str) -> list[dict]:
    parsed_docs = []
    for row in pq.read_table(
        f"{folder}/source_docs.parquet", filters=[("collection", "=", collection)]
    ).to_pylist():
        try:
            parsed_docs.append(
                json.loads(
                    row["body"] or "",
                    parse_float=RawJsonNumber,
                    parse_int=RawJsonNumber,
                )
            )
        except ValueError:
            continue
    return [document for document in parsed_docs if isinstance(document, dict)]


def to_bronze_text(value) -> str:
    if not value or (isinstance(value, RawJsonNumber) and float(value) == 0):
        return ""
    return (f"[{', '.join(value)}]" if isinstance(value, list) else str(value)).replace(
        "'", ""
    )


def read_landed_lines(target: str, collection: str) -> list[str]:
    files = Path(target, "landing.json", f"collection={collection}").glob("part-*")
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")
        if line
    ]


@pytest.mark.parametrize("data", ["sample", "dirty"])
def test_loaded_entries_match_python_json_parser(spark, request, data):
    folder = request.getfixturevalue(data)
    columns = [
        column for column in BRONZE_ENTRIES.columns if column != "previous_versions"
    ]
    expected = [
        tuple(
            to_bronze_text(document.get(ENTRIES.renamed_fields.get(column, column)))
            for column in columns
        )
        for document in read_valid_json_objects(folder, "entries")
    ]
    assert collect_rows(load_bronze_entries(spark, folder), *columns) == sort_rows(
        expected
    )


def test_landing_is_idempotent_and_drops_sensitive_fields(spark, dirty, target):
    land_collections(spark, dirty, target)
    land_collections(spark, dirty, target)
    for collection in ("users", "entries"):
        expected_docs = [
            {
                name: value
                for name, value in document.items()
                if name not in ("_id", "password")
            }
            for document in read_valid_json_objects(dirty, collection)
        ]
        landed_docs = [
            json.loads(line, parse_float=RawJsonNumber, parse_int=RawJsonNumber)
            for line in read_landed_lines(target, collection)
        ]
        assert sorted(landed_docs, key=repr) == sorted(expected_docs, key=repr)


def test_drops_all_sensitive_field_occurrences_at_top_level_only(spark, source, target):
    body = r'{"password": "x", "a": {"_id": 1}, "_id": {"b": [2]}, "password": "y", "c": "\"password\": 3"}'
    source.add(SOURCE_DOCS, documents("users", body))
    land_collections(spark, source, target)
    assert [json.loads(line) for line in read_landed_lines(target, "users")] == [
        {"a": {"_id": 1}, "c": '"password": 3'}
    ]


def test_landing_accepts_only_valid_json_objects(spark, source):
    invalid_bodies = [
        '{"a": 1}{"a": 2}',
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": [NaN]}',
        '{"a": 01}',
        "{a: 1}",
    ]
    invalid_bodies += [
        '{"a": "\n"}',
        "null",
        '{"a": [1}]}',
        "{\"a\": {'b': 1}}",
        '[{"a": 1}]',
        "{} {}",
        '{"a": "\\x"}',
    ]
    large_body = json.dumps({"a": 'long \\ " text' * 50_000, "b": list(range(50_000))})
    valid_bodies = [" {} ", '\n{"a" : [ {"b": "}"} ] }\n', large_body]
    source.add(SOURCE_DOCS, documents("users", *invalid_bodies, *valid_bodies))
    assert collect_rows(
        land_collections(spark, source, collections=["users", "notes"])
    ) == [
        ("notes", "skipped", 0, 0),
        ("users", "success", len(valid_bodies), len(invalid_bodies)),
    ]


@pytest.mark.parametrize(
    "value",
    ["[" * 500 + "1" + "]" * 500, '{"a":' * 3000 + "1" + "}" * 3000, "7" * 1100],
    ids=["500 deep", "3000 deep", "1100 digits"],
)
def test_accepts_deeply_nested_values_and_long_numbers(spark, source, value):
    versions = f'[{{"x": {value}, "price": 1}}]'
    body = f'{{"notes": {value}, "previous_versions": {versions}, "items": "t\\u0065a", "price": 3}}'
    source.add(SOURCE_DOCS, documents("entries", body, body[:-1], body + "}"))
    assert collect_rows(land_collections(spark, source, collections=["entries"])) == [
        ("entries", "success", 1, 2)
    ]
    assert collect_rows(load_bronze_entries(spark, source), "notes", "items") == [
        (value, "tea")
    ]
    assert collect_rows(entry_version_history(spark, source), "items", "price") == [
        (None, "1.00"),
        ("tea", "3.00"),
    ]
    assert document_field_drift(spark, source).count() == 4


@pytest.mark.parametrize("collections", [None, [], ["../users"]])
def test_landing_rejects_missing_or_invalid_collection_names(spark, dirty, collections):
    with pytest.raises(ValueError):
        land_collections(spark, dirty, collections=collections)


def test_supports_json_array_export_files(spark, tmp_path):
    (tmp_path / "users.json").write_text(
        '[\n {"username": "ann", "password": "x"},\n 7\n]\n'
    )
    (tmp_path / "users.2.json").write_text('[{"username": "b]ob", "admin": true}]')
    (tmp_path / "entries.json").write_text("[]")
    (tmp_path / "entries.2.json").write_text(' [1, "two"]')
    assert collect_rows(load_bronze_users(spark, str(tmp_path))) == [
        ("ann", "", ""),
        ("b]ob", "True", ""),
    ]
    status_df = land_collections(spark, str(tmp_path), collections=["entries", "users"])
    assert collect_rows(status_df) == [
        ("entries", "skipped", 0, 2),
        ("users", "success", 2, 1),
    ]

    (tmp_path / "users.3.json").write_text('[{"username": "cy"}, {"userna')
    with pytest.raises(
        SparkRuntimeException, match="users.3.json is not a whole JSON array"
    ):
        load_bronze_users(spark, str(tmp_path))


def test_converts_json_values_to_text_preserving_number_format(spark, source):
    cases = {
        "12.50": "12.50",
        "1E2": "1E2",
        "0.0": "",
        "-0": "",
        '"0"': "0",
        "false": "",
        '"false"': "false",
    }
    cases |= {
        "true": "True",
        "{ }": "",
        '["it\'s", "b", "b"]': "[its, b, b]",
        '[""]': "[]",
        '1, "price": 2': "2",
    }
    bodies = [
        f'{{"notes": {json.dumps(raw_json)}, "price": {raw_json}}}'
        for raw_json in cases
    ]
    source.add(SOURCE_DOCS, documents("entries", *bodies))
    expected = {raw_json.replace("'", ""): text for raw_json, text in cases.items()}
    assert (
        dict(collect_rows(load_bronze_entries(spark, source), "notes", "price"))
        == expected
    )


def test_preserves_previous_versions_regardless_of_field_order(spark, source):
    histories = [{"items": "tea", "price": 5}], [{"price": 5, "items": "tea"}]
    source.add(
        SOURCE_DOCS,
        documents(
            "entries", *({"previous_versions": history} for history in histories)
        ),
    )
    (first,), (second,) = collect_rows(
        load_bronze_entries(spark, source), "previous_versions"
    )
    assert first == second
    assert json.loads(first) == histories[0]


def test_empty_export_does_not_overwrite_existing_table(
    spark, source, target, tmp_path
):
    source.add(SOURCE_DOCS, documents("users", {"username": "ann", "admin": True}))
    load_bronze_users(spark, source, target)
    failed_export = InputFolder(tmp_path / "failed")
    failed_export.add(SOURCE_DOCS, documents("users", '{"username": "an'))
    with pytest.raises(EmptyCollectionError):
        load_bronze_users(spark, failed_export, target)
    (row,) = Warehouse(spark, target).read(BRONZE_USERS, audit=True).collect()
    assert row[:3] == ("ann", "True", "")
    assert row.created_at and row.created_by


def test_duplicate_field_uses_type_of_last_occurrence(spark, source):
    source.add(SOURCE_DOCS, documents("users", '{"a": 1, "a": "1", "A": null}', "{}"))
    drift_df = document_field_drift(spark, source)
    assert collect_rows(drift_df) == [
        ("users", "A", "null", 1, 1),
        ("users", "a", "string", 1, 1),
    ]


def test_extracts_fields_from_shallow_documents_without_tokenizing(spark):
    values = [
        "12.50",
        "true",
        "[ ]",
        "{}",
        '["ann", 1 ]',
        '{"b": "},"}',
        '[{"b": ["ann"]} , {"c": null}]',
    ]
    bodies_df = make_df(
        spark, "body string", [(f' {{"a": 0, "a" : {value} }}\n',) for value in values]
    )
    with patch("tallyhouse.functions.documents._TOKEN", "(?!)"):
        extracted_df = bodies_df.select(
            field_values(F.col("body"), "a")["a"].alias("a")
        )
    assert collect_rows(extracted_df) == sort_rows(zip(values))


def test_validates_entire_document_despite_valid_shallow_prefix(spark):
    valid_bodies = [
        "{}",
        '{"a": 1}',
        '{"a": 1}',
        '{"a": 1, "a": null}',
        '{"a": 1, "b": [[{"c": {}}]], "": 2}',
    ]
    # Synthetic suffixes that intentionally produce malformed JSON.
    invalid_suffixes = [
        "",
        ",",
        ",}",
        "}}",
        "} x",
        '}, "b": 2}',
        '} {"b": 2}',
        ' "b": 2}',
        ", 'b': 2}",
        ', "b": 01}',
    ]
    bodies = [
        *valid_bodies,
        None,
        "",
        ',"a": 1}',
        *('{"a": 1' + suffix for suffix in invalid_suffixes),
    ]
    assert collect_rows(
        drop_json_fields(make_df(spark, "body string", zip(bodies)), ["_id"])
    ) == sort_rows(zip(valid_bodies))
