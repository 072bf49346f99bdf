"""Tests for missing value imputation and categorical encoding."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array

from roadlake.operators import encode, impute
from roadlake.operators.fill_values import CONSTANT_FILLS, FillValues
from roadlake.plans.common import read_typed_records
from roadlake.sources.tables import read_table
from tests.helpers import make_accidents_df, assert_same_rows, collect_rows


def filled(spark, column, dep_value_pairs):
    typed_df = make_accidents_df(
        spark, [{"dep": dep, column: value} for dep, value in dep_value_pairs]
    )
    imputed_df = FillValues.learn(typed_df).apply(typed_df, with_sources=True)
    return collect_rows(
        imputed_df.orderBy("num_acc").select(column, f"{column}_source")
    )


def test_global_mean_is_computed_after_department_imputation(spark):
    result = filled(
        spark, "lat", [("A", 1.0), ("A", 3.0), ("A", None), ("B", 10.0), ("C", None)]
    )
    assert (result[2], result[4]) == ((2.0, "department"), (4.0, "overall"))


def test_null_department_has_group_mean_but_no_group_mode(spark):
    assert filled(spark, "lat", [(None, 6.0), (None, None), ("A", 2.0)])[1] == (
        6.0,
        "department",
    )
    zones = [(None, None), (None, "G"), (None, "G"), *[("A", "M")] * 3]
    assert filled(spark, "gps", zones)[0] == ("M", "overall")


def test_global_mode_includes_imputed_zones_and_ties_use_smallest_value(spark):
    result = filled(
        spark, "gps", [("A", "M"), ("A", "G"), ("A", None), ("B", "M"), ("C", None)]
    )
    assert (result[2], result[4]) == (("G", "department"), ("G", "overall"))


def test_mode_can_be_null(spark):
    assert filled(spark, "gps", [("A", None), ("A", None), ("A", "M")])[0] == (
        "Unknown",
        "default",
    )
    assert filled(spark, "lat", [(None, None)]) == [(None, "none")]


def test_saved_single_pass_fill_values_match_chained_imputation(
    spark, awkward_dir, tmp_path
):
    typed_df = read_typed_records(spark, awkward_dir)
    chained_df = (
        typed_df.transform(impute.impute_group_mean, ["lat", "lon"], ["dep"])
        .transform(impute.impute_global_mean, ["lat", "lon"])
        .transform(impute.impute_group_mode, "gps", "dep")
        .transform(impute.impute_global_mode, "gps")
        .transform(impute.impute_constants, CONSTANT_FILLS)
        .transform(impute.impute_global_mode, "dep")
    )
    FillValues.learn(typed_df).save(str(tmp_path))
    assert_same_rows(FillValues.load(spark, str(tmp_path)).apply(typed_df), chained_df)


def test_one_hot_encoding_matches_mllib(spark, awkward_dir):
    # MLlib rejects the empty string as a category; a common prefix avoids it and preserves sort order.
    accidents_df = read_table(spark, awkward_dir, "accidents").selectExpr(
        "*", "'code ' || atm AS code"
    )
    stages = [
        StringIndexer(inputCol="code", outputCol="slot", handleInvalid="keep"),
        OneHotEncoder(inputCol="slot", outputCol="vector"),
    ]
    expected_df = (
        Pipeline(stages=stages)
        .fit(accidents_df)
        .transform(accidents_df)
        .select("num_acc", vector_to_array("vector"))
    )
    encoded_df = encode.one_hot_encode(
        accidents_df, encode.fit_vocabulary(accidents_df, ["atm"])
    )
    assert_same_rows(encoded_df.select("num_acc", "atm_ohe"), expected_df)


def test_null_and_unseen_values_share_the_last_index(spark):
    index_df = encode.build_category_index(
        make_accidents_df(spark, [{"lum": value} for value in "zzba"]), ["lum"]
    )
    assert_same_rows(
        index_df,
        [
            ("lum", 0, "z", 2),
            ("lum", 1, "a", 1),
            ("lum", 2, "b", 1),
            ("lum", 3, None, 0),
        ],
    )
    new_df = make_accidents_df(spark, [{"lum": "b"}, {"lum": "new"}, {}])
    indexed_df = encode.with_category_indices(new_df, index_df).select(
        "lum", "lum_index"
    )
    assert_same_rows(indexed_df, [("b", 2), ("new", 3), (None, 3)])


def test_fit_vocabulary_raises_on_too_many_categories(spark, monkeypatch):
    monkeypatch.setattr(encode, "MAX_ONE_HOT_SLOTS", 2)
    with pytest.raises(ValueError, match="too many"):
        encode.fit_vocabulary(
            make_accidents_df(spark, [{"lum": value} for value in "abc"]), ["lum"]
        )
