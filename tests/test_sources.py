"""Tests for table I/O, scratch storage and configuration."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from panelforge.config import Config
from panelforge.session import run_in_parallel
from panelforge.sources import files, schemas, scratch
from panelforge.sources.inputs import InputPaths
from panelforge.sources.schemas import MissingColumnsError
from panelforge.sources.tables import (
    read_table,
    create_small_df,
    write_csv,
    write_parquet,
)
from tests.comparing import assert_same_rows, executed_plan


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text(
        "day.of.sale,item_cnt_day,item_price,ITEM_ID,shop_id,date_block_num\n"
        "x,NA,9.5,3,2,1\nx,1,,3,2,1\n"
    )
    df = read_table(spark, path, schemas.SALES)
    assert df.schema == schemas.SALES
    assert df.collect() == [(1, 2, 3, 9.5, None), (1, 2, 3, None, 1.0)]
    assert read_table(spark, path, schemas.SALES, keep_others=True).first()[-1] == "x"


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text("a,b,c\n1,1.5,x\n")
    assert read_table(spark, path).dtypes == [
        ("a", "int"),
        ("b", "double"),
        ("c", "string"),
    ]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    # Synthetic names covering every case that needs quoting.
    names = ['ТД "Ольмера", 2', " padded ", "two\nlines", "back\\slash", "NA", "", None]
    shops = create_small_df(
        spark, list(enumerate(names)), "shop_id long, shop_name string"
    )
    write_csv(shops, tmp_path / "shops")
    assert_same_rows(
        read_table(spark, tmp_path / "shops", schemas.SHOPS, multi_line=True), shops
    )


def test_csv_reader_uses_per_file_headers_and_splits_files(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 1024)
    lines = "".join(f'{shop_id},"shop, {shop_id}"\r\n' for shop_id in range(500))
    (tmp_path / "a.csv").write_text("shop_id,shop_name\r\n" + lines)
    (tmp_path / "b.csv").write_text('area,shop_name,shop_id\n7,"shop, 500",500')
    shops = read_table(spark, tmp_path, schemas.SHOPS)
    assert sorted(shops.collect()) == [
        (shop_id, f"shop, {shop_id}") for shop_id in range(501)
    ]
    assert shops.rdd.getNumPartitions() > 5


# Synthetic malformed lines: a decimal comma, a truncated line, an empty key and a non-numeric price.
@pytest.mark.parametrize(
    "line, problem",
    [
        ("1,2,3,4,5,1", "number of fields"),
        ("1,2,3,4", "number of fields"),
        ("1,,3,4.5,1", "no shop_id"),
        ("1,2,3,cheap,1", "unreadable item_price"),
    ],
)
def test_malformed_csv_line_fails_job_and_is_reported(spark, tmp_path, line, problem):
    (tmp_path / "sales.csv").write_text(f"{','.join(schemas.SALES.names)}\n{line}\n")
    with pytest.raises(SparkRuntimeException, match=f"sales.csv .*{problem}: {line}"):
        read_table(spark, tmp_path / "sales.csv", schemas.SALES).collect()


def test_missing_column_error_includes_column_name(spark, small_dir, tmp_path):
    (tmp_path / "shops.csv").write_text("shop_id,name\n1,x\n")
    with pytest.raises(MissingColumnsError, match="shop_name"):
        InputPaths(small_dir, shops=str(tmp_path / "shops.csv")).read(spark)
    with pytest.raises(MissingColumnsError, match="item_price"):
        InputPaths(small_dir, sales=f"{small_dir}/score_pairs.parquet").read(spark)


@pytest.mark.parametrize("damaged", range(3))
@pytest.mark.parametrize(
    "name, column",
    [
        ("daily_sales", "item_price"),
        ("shops", "shop_name"),
        ("model_nodes", "drawn_features"),
    ],
)
def test_missing_column_in_any_parquet_file_reports_file_name(
    spark, awkward_dir, tmp_path, name, column, damaged
):
    table = pq.read_table(f"{awkward_dir}/{name}.parquet")
    for file_index in range(3):
        renamed = table.rename_columns(
            {column: "other"} if file_index == damaged else {}
        )
        pq.write_table(renamed, tmp_path / f"day {file_index}.parquet")
    with pytest.raises(
        MissingColumnsError, match=f"day {damaged}.parquet lacks .* {column};"
    ):
        read_table(spark, tmp_path, schemas.SCHEMAS_BY_TABLE[name])


def test_parquet_validation_accepts_sentinels_and_nulls_and_preserves_pushdown(
    spark, tmp_path
):
    # The first shop ID equals the sentinel value used for a missing column.
    for month, column in enumerate(["SHOP_ID", "shop_id"]):
        (tmp_path / f"month={month}").mkdir()
        table = pa.table(
            {
                column: [-9123456789012345678, 1],
                "open": pa.array([None] * 2, pa.bool_()),
            }
        )
        pq.write_table(table, tmp_path / f"month={month}/rows.parquet")
    schema = StructType.fromDDL("month int, shop_id long, open boolean")
    filtered_df = read_table(spark, tmp_path, schema).filter("shop_id > 0")
    assert "greaterthan(shop_id,0)" in executed_plan(filtered_df).lower()
    assert sorted(filtered_df.collect()) == [(0, 1, None), (1, 1, None)]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="daily_sales"):
        InputPaths(str(tmp_path)).read(spark)


def test_rerun_overwrites_output_but_not_unrelated_files(spark, tmp_path):
    write_parquet(spark.range(5), tmp_path / "out")
    assert write_parquet(spark.range(2), tmp_path / "out").count() == 2

    (tmp_path / "notes.txt").write_text("keep me")
    for existing_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_parquet(spark.range(1), existing_path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_scratch_tables_are_written_under_scratch_root(spark):
    scratch_root = Path(scratch.get_scratch_root(spark).removeprefix("file:"))
    materialized_df = scratch.materialize(spark.range(3), "test")
    assert materialized_df.count() == 3
    for file_uri in materialized_df.inputFiles():
        assert Path(file_uri.removeprefix("file:")).is_relative_to(scratch_root)


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    unscoped_folder = scratch.create_scratch_folder(spark, "test")
    with scratch.scratch_scope():
        scoped_folders = run_in_parallel(
            spark, lambda name: scratch.create_scratch_folder(spark, name), ["a", "b"]
        )
        assert all(files.exists(spark, folder) for folder in scoped_folders)
    assert [
        files.exists(spark, folder) for folder in (unscoped_folder, *scoped_folders)
    ] == [True, False, False]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_config_is_parsed_from_toml():
    config = Config.from_toml(
        "max_price = 500\nlags = [1, 4]\n[shop_aliases]\n3 = 4\n[boosting]\nmax_depth = 3"
    )
    assert (config.max_price, config.lags, config.shop_aliases) == (500, (1, 4), {3: 4})
    assert (config.boosting.max_depth, config.boosting.patience) == (3, 10)
    with pytest.raises(ValueError):
        Config(score_month=5)
