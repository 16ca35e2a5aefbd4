"""Catalogs from CSV exports, stored ML vectors, and groups of tracks."""

import math
from collections import defaultdict

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import LongType, StructType

from cadenza import spec
from cadenza.operators.cleaning import MissingColumnsError
from cadenza.operators.features import vector_values
from cadenza.operators.sound_groups import group_by_sound
from cadenza.plans.catalog_jobs import prepare_catalog_from_csv
from cadenza.sources.tables import number_records, read_csv_catalog


def test_csv_records_keep_values_and_get_their_number(spark, tmp_path):
    # The second file is the larger one, which Spark plans first.
    (tmp_path / "part-0.csv").write_text('a,b\n"x, ""y""\nz", 1\n,""\n', newline="")
    (tmp_path / "part-1.csv").write_text("a,b\n" + "".join(f"t{i}\\,\t{i} \n" for i in range(500)), newline="")
    got = sorted(map(tuple, number_records(read_csv_catalog(spark, str(tmp_path)), "n").collect()))
    assert got[:3] == [(1, 'x, "y"\nz', " 1"), (2, None, ""), (3, "t0\\", "\t0 ")]
    assert got[3:] == [(i + 3, f"t{i}\\", f"\t{i} ") for i in range(1, 500)]


def test_csv_without_required_columns_fails_naming_them(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text(",".join(c for c in spec.REQUIRED_COLUMNS if c not in ("energy", "tempo")) + "\n")
    with pytest.raises(MissingColumnsError, match="energy.*tempo"):
        prepare_catalog_from_csv(spark, str(tmp_path))


def test_vector_values_of_sparse_dense_and_missing_vectors(spark):
    schema = StructType().add("n", LongType()).add("v", VectorUDT())
    rows = [(1, Vectors.sparse(4, {1: 2.0})), (2, Vectors.dense([0, 2, 0, 0])), (3, None)]
    got = spark.createDataFrame(rows, schema).select("n", vector_values("v").alias("values"))
    assert {r.n: r["values"] for r in got.collect()} == {1: [0, 2, 0, 0], 2: [0, 2, 0, 0], 3: []}


def _tracks(spark, points):
    columns = ", ".join(f"{c} float" for c in spec.FEATURE_COLUMNS)
    return spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], f"row_no long, {columns}")


def test_clear_groups_are_found(spark):
    points = [(100 * (i % 3) + 0.01 * i,) + (0,) * 10 for i in range(60)]
    groups = defaultdict(set)
    for row in group_by_sound(_tracks(spark, points), groups=3).collect():
        groups[row.group_no].add(row.row_no % 3)
        assert row.distance < 0.1
    assert sorted(groups) == [0, 1, 2] and all(len(kinds) == 1 for kinds in groups.values())


def test_few_distinct_tracks_are_groups_of_their_own(spark):
    rows = group_by_sound(_tracks(spark, [(i % 4,) + (5,) * 10 for i in range(12)])).collect()
    assert len({(r.row_no % 4, r.group_no) for r in rows}) == 4 and {r.group_no for r in rows} == {0, 1, 2, 3}
    assert all(math.isclose(r.distance, 0, abs_tol=1e-9) for r in rows)
    assert group_by_sound(_tracks(spark, [(1,) * 11]).limit(0)).count() == 0
