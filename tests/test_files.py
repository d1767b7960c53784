"""Tests for lossless export round trips and drop folder ingestion. The edge-case strings are synthetic."""

import csv
import io
import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import make_point, pool, read_report, sample_data_dir, values
from yieldmart.errors import MissingDatasetError
from yieldmart.plans import conversion, exports, inbox
from yieldmart.schemas import SERIES_JSON
from yieldmart.sinks.files import load_json
from yieldmart.sources import csv_text, json_arrays
from yieldmart.sources.tables import read_latest

EDGE_CASE_STRINGS = [
    *["", " ", " a ", "a,b", '"', '""', 'say "hi"', "\\", '\\"', "#note", "null", "\t"],
    *[
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "\u2028",
        "\ufeffa",
        "\0",
        "a\0b",
        "ø🙂",
        "x" * 100_000,
        None,
    ],
]
EDGE_CASE_NUMBERS = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e13 / 3, 2e23, None]


def make_inbox_rows(files):
    return [{"file_name": name, "content": content} for name, content in files.items()]


def reference_csv_records(files):
    """Return the expected records by parsing the files with the standard library's CSV reader."""
    records = []
    for name, content in files.items():
        lines = [
            [cell or None for cell in line]
            for line in csv.reader(io.StringIO(content or "", newline=""))
            if line
        ]
        if name.endswith(".csv"):
            table = name.split(".")[0].lower().replace(" ", "_")
            records += [
                (table, name, lines[0], cells)
                for cells in lines[1:]
                if len(cells) == len(lines[0])
            ]
    return sorted(map(repr, records))


def test_csv_export_preserves_characters_and_distinguishes_null_from_empty(
    spark, tables, out_dir
):
    pools = [
        pool(f"{text}{index}", symbol=text, pool_old=text)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    exported = exports.export_pools_csv(spark, tables(pools=pools), out_dir)

    assert {
        row.pool: (row.symbol, row.pool_old_clean) for row in exported.collect()
    } == {row["pool"]: (row["symbol"], row["symbol"]) for row in pools}
    assert read_report(out_dir, "export_pools_csv")["rows"] == len(EDGE_CASE_STRINGS)


@pytest.mark.parametrize(
    "export", [exports.export_series_csv, exports.export_series_json]
)
def test_series_exports_preserve_precision_and_overwrite_previous_output(
    spark, tables, out_dir, export
):
    data_dir = tables(
        pool_points=[
            make_point(text, None, number)
            for text in EDGE_CASE_STRINGS[:-1]
            for number in EDGE_CASE_NUMBERS
        ]
    )
    export(spark, data_dir, out_dir)
    source_df = spark.read.parquet(f"{data_dir}/pool_points.parquet")
    assert values(export(spark, data_dir, out_dir), "pool_id", "tvl_usd") == values(
        source_df, "pool_id", "tvl_usd"
    )


def test_ndjson_export_includes_all_keys_and_table_definition(spark, tables, out_dir):
    data_dir = tables(
        pools=[pool("p", symbol='a\r\n"b"', pool_old=None)],
        pool_points=[make_point("p", "2025-01-02")],
    )
    (row,) = exports.publish_facts_ndjson(spark, data_dir, out_dir).collect()

    assert (
        json.loads(row.line).items()
        >= {"day": "2025-01-02", "address": None, "symbol": 'a\r\n"b"'}.items()
    )
    columns = json.loads(Path(out_dir, "exports/facts.definition.json").read_text())[
        "columns"
    ]
    assert [column["name"] for column in columns] == list(json.loads(row.line))
    assert [column["type"] for column in columns] == ["date", "varbinary"] + [
        "varchar"
    ] * 4 + ["double"] * 4


def test_published_pools_are_overwritten_and_can_be_cleared(spark, tables, out_dir):
    data_dir = tables(
        pools=[pool("p", underlying_tokens=["a", None], reward_tokens=[])]
    )
    exports.publish_pools(spark, data_dir, out_dir)
    published = exports.publish_pools(spark, data_dir, out_dir)
    assert values(published, "underlying_tokens", "reward_tokens") == [
        ('["a",null]', None)
    ]

    exports.clear_published_pools(spark, out_dir)
    cleared = spark.read.parquet(f"{out_dir}/published/pools")
    assert (cleared.count(), cleared.dtypes) == (0, published.dtypes)


def test_csv_parser_matches_stdlib_on_sample_files(spark):
    data_dir = sample_data_dir("sf0.01")
    files = {
        row["file_name"]: row["content"]
        for row in pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist()
    }
    parsed = inbox.ingest_csv_folder(spark, data_dir)
    assert sorted(
        repr(tuple(row)) for row in parsed.collect()
    ) == reference_csv_records(files)


def test_csv_parser_matches_stdlib_on_random_input(spark, tables):
    rng = random.Random(1)
    tokens = ["a", " ", ",", ",", '"', '""', "\n", "\r\n", "\\"]
    files = {
        f"T.{index}.csv": "x,y\n" + "".join(rng.choices(tokens, k=25))
        for index in range(500)
    }
    files |= {
        "T.long.csv": 'x,y\n"' + 'a"",\n' * 20_000 + '",b',
        "T.null.csv": None,
        "T.CSV": "x\n1",
    }
    parsed = inbox.ingest_csv_folder(spark, tables(inbox_files=make_inbox_rows(files)))
    assert sorted(
        repr(tuple(row)) for row in parsed.collect()
    ) == reference_csv_records(files)


@pytest.mark.parametrize("block_lines", [1, 3])
def test_csv_parsing_is_independent_of_split_boundaries(
    spark, tables, tmp_path, settings, monkeypatch, block_lines
):
    monkeypatch.setattr(csv_text, "BLOCK_LINES", block_lines)
    settings(
        **{
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(2)
    tokens = ["a", "ø", ",", ",", '"', '""', "\n", "\r\n", "\\"]
    files = {
        f"T.{size}.csv": "x,y\n" + "".join(rng.choices(tokens, k=size))
        for size in (*range(25), 30_000)
    }
    files |= {
        "T.late.csv": '\n\r\n\n\n"x\n\n\nx",y\n1,2\n\n\n\n3,4',
        "T.empty.csv": "",
        "T.CSV": "x\n1",
    }
    files |= {
        "T.open.csv": 'x\n"a\n',
        "T.cut.csv": 'x\n"a',
        "T.long.csv": 'x,y\n"' + 'a"",\n' * 2_000 + '",b',
    }
    bom_files = {
        "T.marked open.csv": files["T.open.csv"],
        "T.marked cut.csv": files["T.cut.csv"],
    }
    folder = tmp_path / "drop"
    folder.mkdir()
    for name, content in (files | bom_files).items():
        (folder / name).write_bytes(
            content.encode("utf-8-sig" if name in bom_files else "utf-8")
        )
    parsed = inbox.ingest_csv_folder(spark, tables(), folder=str(folder))
    assert sorted(
        repr(tuple(row)) for row in parsed.collect()
    ) == reference_csv_records(files | bom_files)


def test_csv_ingestion_unions_by_name_and_handles_edge_case_names(
    spark, tables, out_dir, monkeypatch
):
    monkeypatch.setattr(inbox, "_LAYOUTS_AT_ONCE", 3)
    files = {
        "Gas Fees.1.csv": "day,fee.usd\n1,2\n1\n",
        "gas fees.2.csv": "fee.usd,day,note\r\n4,3,x\r\n",
        "/odd/*[ø]%.csv": "a,A,a,\n1,2,3,4",
        ".csv": "only\n1",
        "ø" * 100 + ".csv": "long\n2",
    }
    data_dir = tables(inbox_files=make_inbox_rows(files))
    for _ in range(2):
        inbox.ingest_csv_folder(spark, data_dir, out_dir)

    def read_table(name):
        return spark.read.parquet(f"{out_dir}/{inbox.get_csv_table_folder(name)}")

    assert values(read_table("gas_fees"), "day", "`fee.usd`", "note") == [
        ("1", "2", None),
        ("3", "4", "x"),
    ]
    assert values(read_table("/odd/*[ø]%")) == [("1", "2", "3", "4")]
    assert values(read_table("")) == ["1"]
    assert values(read_table("ø" * 100)) == ["2"]
    assert (
        read_report(out_dir, "ingest_csv_folder").items()
        >= {"tables": 4, "quarantined_records": 1}.items()
    )
    table_index = dict(values(spark.read.parquet(f"{out_dir}/raw/csv_table_index")))
    assert table_index["gas_fees"] == inbox.get_csv_table_folder("gas_fees")


def test_tables_with_same_schema_are_written_in_one_batch(spark, tables, out_dir):
    files = {f"t{index}.csv": f"a,b\n{index},x" for index in range(60)}
    inbox.ingest_csv_folder(spark, tables(inbox_files=make_inbox_rows(files)), out_dir)
    assert (
        read_report(out_dir, "ingest_csv_folder").items()
        >= {"tables": 60, "layouts": 1}.items()
    )
    assert values(
        spark.read.parquet(f"{out_dir}/{inbox.get_csv_table_folder('t7')}")
    ) == [("7", "x")]


@pytest.mark.parametrize("from_folder", [True, False], ids=["files", "table"])
def test_json_parsing_is_independent_of_split_boundaries(
    spark, tables, tmp_path, settings, monkeypatch, from_folder
):
    monkeypatch.setattr(json_arrays, "BLOCK_BRACES", 2)
    settings(
        **{
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(0)
    pool_ids = ["".join(rng.choices('}{][",\\ø', k=6)) for _ in range(150)]
    records = [
        {"extra": rng.choice([{}, [{"a": {}}], 1]), "pool_id": pool_id}
        for pool_id in pool_ids
    ]
    flat = json.dumps(records, indent=1)
    nested = json.dumps(
        [records[:70], {"skipped": records[:5]}, [], None, records[70:]],
        ensure_ascii=False,
    )
    malformed = {
        "cut": flat[: flat.rindex("}") + 1],
        "tail": flat + "}",
        "twice": flat + flat,
    }
    malformed["hole"] = flat.replace(":", "", 1)
    files = {
        f"tvl_{name}.json": content
        for name, content in {"flat": flat, "nested": nested, **malformed}.items()
    }
    (tmp_path / "drop").mkdir()
    for name, content in files.items():
        (tmp_path / "drop" / name).write_text(content)

    folder = f"{tmp_path}/drop" if from_folder else None
    converted = inbox.convert_series_json(
        spark, tables(inbox_files=make_inbox_rows(files)), folder=folder
    )

    expected = [
        (file, pool_id)
        for file in ("tvl_flat.json", "tvl_nested.json")
        for pool_id in sorted(pool_ids)
    ]
    assert values(converted, "file_name", "pool_id") == expected


def test_converts_any_json_array_and_preserves_output_on_malformed_input(
    spark, tmp_path, out_dir
):
    records = [
        {"id": 2**62 + index, "day": "2025-01-01", "tags": [None, "}"]}
        for index in range(9000)
    ]
    (tmp_path / "things.json").write_text(json.dumps(records, indent=1))
    converted = conversion.json_to_parquet(
        spark, str(tmp_path), out_dir, dataset="things"
    )
    assert converted.orderBy("id").toArrow().to_pylist() == records

    (tmp_path / "things.json").write_text(json.dumps(records)[:-1])
    with pytest.raises(Exception, match="not a complete JSON array"):
        conversion.json_to_parquet(
            spark, str(tmp_path), out_dir, dataset="things", schema="id bigint"
        )
    assert spark.read.parquet(f"{out_dir}/raw/things.parquet").count() == len(records)
    with pytest.raises(MissingDatasetError):
        conversion.parquet_to_json(spark, str(tmp_path), out_dir, dataset="things")


def test_converts_json_dumps_from_filesystem(spark, tmp_path, out_dir):
    files = {
        "TVL flat.json": '[{"pool_id": "a", "apy": "1", "tvl_usd": 2}, null, [{"pool_id": "skipped"}]]',
        "tvl_nested.json": '[[{"pool_id": "b"}, 3], {"pool_id": "skipped"}, [], [{"tvl_usd": [1]}]]',
        "tvl_cut.json": '[{"pool_id": "c"}, {',
        "tvl_object.json": '{"pool_id": "d"}',
        "state.json": '[{"pool_id": "e"}]',
    }
    folder = tmp_path / "drop"
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_text(content)

    converted = inbox.convert_series_json(spark, "unused", out_dir, folder=str(folder))

    assert values(converted, "file_name", "pool_id", "tvl_usd", "apy") == [
        ("TVL flat.json", "a", 2, None),
        ("tvl_nested.json", "b", None, None),
        ("tvl_nested.json", None, None, None),
    ]
    report = read_report(out_dir, "convert_series_json")
    assert (
        report["before"]["rows"],
        report["after"]["rows"],
        report["unreadable_dumps"],
    ) == (3, 3, 2)


def test_json_arrays_load_with_or_without_a_schema(spark, tmp_path):
    path = tmp_path / "series.json"
    path.write_text(
        json.dumps([{"pool_id": "a", "apy": 1}, {"pool_id": "b", "apy": 2.5}], indent=2)
    )
    for schema in (SERIES_JSON, None):
        assert values(load_json(spark, str(path), schema, arrays=True), "apy") == [
            1,
            2.5,
        ]


def test_reads_latest_complete_dataset_matching_glob(spark, tmp_path):
    for name, written_at in (("a", 2_000), ("b", 1_000)):
        spark.range(written_at, written_at + 1).write.parquet(f"{tmp_path}/raw_{name}")
        os.utime(tmp_path / f"raw_{name}/_SUCCESS", (written_at, written_at))
    (tmp_path / "raw_unfinished").mkdir()
    assert values(read_latest(spark, f"{tmp_path}/raw_*")) == [2_000]
    with pytest.raises(MissingDatasetError):
        read_latest(spark, f"{tmp_path}/model_*")
