import json
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from cartcast.errors import (
    CartcastError,
    InvalidDataError,
    MissingColumnsError,
    ModelError,
    PublishError,
)
from cartcast.jobs.predict import batch_predict
from cartcast.operators.catalog import validate_products
from cartcast.plans.snapshots import snapshot_validation
from cartcast.schemas import INPUT_TABLES
from cartcast.sources import csv_files
from cartcast.sources.csv_files import write_csv
from cartcast.sources.formats import from_records
from cartcast.sources.registry import (
    ARTIFACT_FILE,
    ModelRegistry,
    collect_model_versions,
    served_model,
)
from cartcast.sources.scratch import new_scratch_path
from cartcast.sources.sinks import KeyedTable
from cartcast.sources.snapshots import SnapshotArchive, load_snapshot_folder
from cartcast.sources.tables import Tables
from tests.odd_tables import MODELS, PRODUCTS, SNAPSHOT_FILES
from tests.support import Stop, assert_same_rows, interrupt_before_publish, utc


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "events.csv"
    path.write_text('event_type,note,product_id,user_id\nview,"a, b",p_1, u_1\n')
    events = Tables(spark, shop_events=str(path)).shop_events
    assert events.collect() == [(" u_1", "p_1", "view", None)]


def test_malformed_event_lines_are_quarantined_or_fail(
    spark, make_tables, tmp_path, output
):
    path = tmp_path / "events.csv"
    malformed = ["u2,p_000", "u3,p_000,view,a,b", 'u4,p_000,view,5" disk']
    path.write_text(
        "\n".join(["user_id,product_id,event_type,note", "u1,p_000,view,", *malformed])
    )
    tables = make_tables(products=PRODUCTS[:1], model_versions=MODELS)
    tables = tables.with_paths(shop_events=str(path))
    assert tables.shop_events.collect() == [("u1", "p_000", "view", None)]
    with pytest.raises(InvalidDataError, match="malformed_event_lines"):
        batch_predict(tables, output, strict=True)
    batch_predict(tables, output)
    quarantined_df = spark.read.parquet(
        (output / "quarantine/malformed_event_lines").path
    )
    assert sorted(row.line_text for row in quarantined_df.collect()) == malformed


def test_event_csv_rejects_quoted_newlines(spark, tmp_path):
    path = tmp_path / "events.csv"
    path.write_text(
        'user_id,product_id,event_type,note\nu1,p1,view,"a\nu9,p9,purchase,b\nc"\n'
    )
    with pytest.raises(InvalidDataError, match="inside quotes"):
        Tables(spark, shop_events=str(path)).shop_events.count()


def test_event_csv_rejects_mismatched_headers(spark, tmp_path):
    folder = tmp_path / "events.csv"
    folder.mkdir()
    (folder / "a").write_text("user_id,product_id,event_type\nu,p,view\n")
    (folder / "b").write_text("product_id,user_id,event_type\np,u,view\n")
    with pytest.raises(InvalidDataError, match="header"):
        Tables(spark, shop_events=str(folder)).shop_events.count()


@pytest.mark.parametrize(
    "ids",
    [
        [
            "".join(text)
            for n in (1, 2, 3)
            for text in product('\0",\r\n #é\\', repeat=n)
        ],
        [],
    ],
    ids=["awkward text", "no rows"],
)
def test_csv_round_trip_preserves_text(make_tables, output, monkeypatch, ids):
    monkeypatch.setattr(csv_files, "_ROWS_PER_FILE", 300)
    tables = make_tables(
        products=[(name, name, 1e-7, float("nan"), -float("inf")) for name in ids]
    )
    write_csv(tables.products, output / "products.csv")
    loaded_df = tables.with_paths(products=(output / "products.csv").path).products
    assert_same_rows(loaded_df, tables.products)


def test_catalog_csv_round_trip_and_product_validation(spark, odd_dir, output):
    products = Tables(spark, odd_dir).products
    csv_path = output / "products.csv"
    write_csv(products, csv_path)
    loaded_df = Tables(spark, products=csv_path.path).products
    assert_same_rows(loaded_df, products.replace("", None, "category"))
    validated = {
        row.product_id: row[5:] for row in validate_products(loaded_df).collect()
    }
    assert validated["p_021"] == (2, [], True)
    assert validated["p_022"] == validated["p_023"] == (1, [], True)
    assert validated["p_030"] == (1, ["price"], False)
    assert validated["p_032"] == (1, ["price", "avg_rating", "popularity_score"], False)


@pytest.mark.parametrize(
    ("table", "lines", "row"),
    [
        ("products", "p,a,1,2,0.5", ("p", "a", 1.0, 2.0, 0.5)),
        (
            "shop_events",
            "u,p,view,2026-03-01T10:00:00Z",
            ("u", "p", "view", utc(2026, 3, 1, 10)),
        ),
        (
            "shop_events",
            "u,p,view,2026-03-01 10:00:00",
            ("u", "p", "view", utc(2026, 3, 1, 10)),
        ),
    ],
)
def test_reads_spreadsheet_csv_with_bom_and_crlf(spark, tmp_path, table, lines, row):
    path = tmp_path / "export.csv"
    path.write_text(
        f"{','.join(INPUT_TABLES[table])}\r\n{lines}\r\n", encoding="utf-8-sig"
    )
    assert_same_rows(getattr(Tables(spark, **{table: str(path)}), table), [row])


def test_missing_column_raises(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        "product_id,category,avg_rating,popularity_score\n"
    )
    with pytest.raises(MissingColumnsError, match="price"):
        Tables(spark, products=str(tmp_path / "products.csv")).products.count()
    spark.sql("SELECT 'u' AS user_id").write.parquet(str(tmp_path / "events"))
    for path in (tmp_path / "events", next((tmp_path / "events").glob("*.parquet"))):
        tables = Tables(spark, shop_events=str(path))
        with pytest.raises(MissingColumnsError, match="product_id"):
            tables.shop_events.count()
        with pytest.raises(MissingColumnsError, match="product_id"):
            tables.stream("shop_events")


def test_snapshot_validation_rejects_empty_input(spark, make_tables):
    with pytest.raises(InvalidDataError):
        snapshot_validation(spark, make_tables(prediction_snapshots=[]).folder)


def test_csv_snapshot_line_numbers_follow_part_file_order(spark, tmp_path):
    folder = tmp_path / SNAPSHOT_FILES[2]
    folder.mkdir()
    header = "user_id,product_id,interactions,price,avg_rating,popularity_score,"
    header += "user_affinity_match,recommendation_score\n"
    for part, users in enumerate(["a", "bcd", "ef"]):
        lines = "".join(f"{user},p,1,2,3,0.4,1,0.5\n" for user in users)
        (folder / f"part-{part}.csv").write_text(header + lines)
    df = Tables(spark, prediction_snapshots=str(folder)).prediction_snapshots
    assert "".join(row.user_id for row in df.orderBy("line_no").collect()) == "abcdef"
    single_file = tmp_path / SNAPSHOT_FILES[3]
    single_file.write_text(header + lines)
    df = Tables(spark, prediction_snapshots=str(single_file)).prediction_snapshots
    expected = [(single_file.name, *row) for row in enumerate("ef", 1)]
    assert [row[:3] for row in df.collect()] == expected


def test_snapshot_folder_loads_only_complete_runs_with_valid_names(output):
    folder = Path(output.path)
    header = "user_id,product_id,interactions,price,avg_rating,popularity_score,"
    header += "user_affinity_match,recommendation_score\n"
    multipart, single, incomplete, empty = (
        f"predictions_{'1' * 14}_{n:08x}.csv" for n in range(4)
    )
    files = {
        f"{multipart}/part-99999": "ab",
        f"{multipart}/part-100000": "b",
        f"{multipart}/_SUCCESS": "",
        single: "ab",
        f"{incomplete}/part-0": "x",
        "predictions_latest.csv": "x",
    }
    for name, users in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            header + "".join(f"{u},p,1,2,3,0.4,1,0.5\n" for u in users)
        )
    (folder / empty).touch()
    assert sorted(row[:4] for row in load_snapshot_folder(output).collect()) == [
        *((multipart, "00000000", *row) for row in enumerate("abb", 1)),
        *((single, "00000001", *row) for row in enumerate("ab", 1)),
    ]
    (folder / empty).write_text("user_id\n")
    with pytest.raises(MissingColumnsError):
        load_snapshot_folder(output)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    configured_dir = spark.conf.get("spark.checkpoint.dir", checkpoint_dir)
    assert new_scratch_path(spark, "trial").path.startswith(configured_dir)


def test_scratch_path_defaults_to_warehouse_dir(spark, tmp_path, monkeypatch):
    checkpoint_dirs = []
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": str(tmp_path)}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    folder = new_scratch_path(spark, "trial").parent
    assert (
        checkpoint_dirs == [folder.path]
        and folder.parent.path == str(tmp_path)
        and folder.exists()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
    with pytest.raises(CartcastError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf=conf), "trial")


def test_published_paths_are_never_overwritten(output):
    path = output / "note.json"
    with path.publishing() as staging:
        staging.write_json("first")
    with pytest.raises(PublishError), path.publishing() as staging:
        staging.write_json("second")
    assert path.read_json() == "first"


def test_keyed_table_upsert_keeps_latest_rows_per_key(spark, output, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_FOLDERS", 2)
    table = KeyedTable(output, {"key": "string", "value": "int"}, ["key"])
    assert table.read().isEmpty()
    expected = {}
    for version, keys in enumerate(["aab", "a", "cc", "b", "c"]):
        updates_df = from_records(
            spark, [{"key": k, "value": version} for k in keys], table.schema
        )
        table.upsert(updates_df, version)
        table.upsert(updates_df.selectExpr("key", "-1 AS value"), version)
        expected |= {key: [(key, version)] * keys.count(key) for key in keys}
        assert_same_rows(
            table.read(), [row for key_rows in expected.values() for row in key_rows]
        )
    folder_types = [folder.name.partition("-")[2] for folder in output.children()]
    assert folder_types == ["full", "changes", "changes"] * 2


def test_small_upserts_are_compacted_without_rewriting_large_table(
    spark, output, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_FOLDERS", 2)
    table = KeyedTable(output, {"key": "bigint", "value": "bigint"}, ["key"])
    table.replace(spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    for version in range(1, 6):
        table.upsert(
            spark.sql(f"SELECT {version % 3}L AS key, {version}L AS value"), version
        )
    assert [folder.name for folder in output.children("*-full")] == [f"{0:012d}-full"]
    assert sorted(table.read().filter("key < 3").collect()) == [(0, 3), (1, 4), (2, 5)]
    assert table.read().count() == 20_000


def test_single_key_lookup_prunes_other_buckets(spark, output):
    table = KeyedTable(
        output, {"key": "bigint", "value": "int"}, ["key"], bucket_by="key"
    )
    for value in (1, 2):
        table.upsert(spark.range(200).selectExpr("id AS key", f"{value} AS value"))
    df = table.read(only=spark.sql("SELECT 7L AS key"))
    assert df.collect() == [(7, 2)]
    assert len({file.split("/")[-2] for file in df.inputFiles()}) == 1
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 8


def test_archived_runs_are_atomic_and_immutable(spark, odd_dir, output):
    df = Tables(spark, odd_dir).prediction_snapshots
    archive = SnapshotArchive(output)
    name = SNAPSHOT_FILES[2]
    with pytest.raises(Stop), interrupt_before_publish(name):
        archive.publish(df)
    assert archive.runs()
    with pytest.raises(InvalidDataError):
        archive.read(name)
    archive.publish(df)
    archive.publish(df.limit(3).union(df))
    assert len(archive.runs()) == 6
    assert_same_rows(archive.read(), df.filter(df.snapshot_file.isin(archive.runs())))
    assert_same_rows(archive.read(name), df.filter(df.snapshot_file == name))
    assert all(name in file for file in archive.read(name).inputFiles())


# These corruption cases are synthetic.
@pytest.mark.parametrize(
    "damage",
    [
        lambda record: json.dumps(record)[:-9],
        lambda record: json.dumps({**record, "features": record["features"][1:]}),
        lambda record: json.dumps({**record, "intercept": None}),
        lambda record: json.dumps({k: v for k, v in record.items() if k != "features"}),
        lambda record: json.dumps(record).replace('"std": 3.0', '"std": 0.0'),
    ],
    ids=["cut short", "a feature short", "no intercept", "no scaler", "no spread"],
)
def test_loading_corrupt_artifact_raises(spark, odd_dir, output, damage):
    registry = ModelRegistry(output)
    version = served_model(Tables(spark, odd_dir).model_versions)
    registry.register(version)
    assert registry.load(version.model_version) == version
    corrupt_path = Path(output.path) / "version-50" / ARTIFACT_FILE
    corrupt_path.parent.mkdir()
    corrupt_path.write_text(damage(version.to_record()))
    with pytest.raises(ModelError):
        registry.load(50)
    with pytest.raises(ModelError):
        registry.as_table()


def test_bulk_registration_matches_individual_registration(spark, odd_dir, output):
    versions_df = Tables(spark, odd_dir).model_versions
    bulk = ModelRegistry(output / "at-once")
    individual = ModelRegistry(output / "singly")
    bulk.register_all(versions_df.limit(1))
    bulk.register_all(versions_df)
    for version in collect_model_versions(versions_df):
        individual.register(version)
        assert bulk.load(version.model_version) == version
        assert bulk.card(version.model_version) == individual.card(
            version.model_version
        )


def test_loading_missing_model_raises(make_tables, output):
    with pytest.raises(ModelError, match="missing"):
        ModelRegistry(output).load(1)
    with pytest.raises(ModelError, match="no model"):
        served_model(make_tables(model_versions=[]).model_versions)
