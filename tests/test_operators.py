"""Tests for operators on handcrafted rows, including code paths for large or skewed tables."""

import math
import random
import re
import statistics

import pytest
from pyspark.ml import Pipeline, feature
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditloom.functions import vectors
from creditloom.functions.verdicts import ensemble_prediction, prediction, verdict
from creditloom.operators import metrics
from creditloom.operators.cleaning import (
    drop_outliers,
    fill_with_medians,
    with_mean_filled,
)
from creditloom.operators.correlation import Correlations
from creditloom.operators.lookup import lookup
from creditloom.operators.medians import exact_median_values
from creditloom.operators.moments import column_moments
from creditloom.operators.ordering import with_rank
from creditloom.operators.scaling import Standardizer, with_min_max_scaled
from creditloom.operators.sizing import materialize_and_measure
from creditloom.operators.vocabulary import Vocabulary
from creditloom.schema import NUMERICS
from creditloom.sources.tables import read_table, create_small_df
from tests.brute_force import pairwise_auc
from tests.comparison import assert_same_table, physical_plan


def make_values_df(spark, values, data_type):
    return create_small_df(spark, enumerate(values), f"id bigint, x {data_type}")


def collect_column(df, column):
    return [row[column] for row in df.orderBy("id").collect()]


def test_mean_imputation_truncates_integers_toward_zero(spark):
    for sign in (1, -1):
        df = make_values_df(spark, [sign, 2 * sign, 2 * sign, None], "int")
        assert collect_column(with_mean_filled(df, ["x"]), "x_filled")[-1] == sign


def test_median_imputation_uses_lower_median_for_even_count(spark):
    df = make_values_df(spark, [4.0, 3.0, None, math.nan, math.inf, 2.0, 1.0], "double")
    for rank_error in (0.0, 0.05):
        assert collect_column(fill_with_medians(df, ["x"], rank_error), "x") == [
            4,
            3,
            2,
            2,
            2,
            2,
            1,
        ]


@pytest.mark.parametrize("hot_value", [-5.0, 0.5, 5.0])
def test_exact_median_across_partitions_with_skewed_values(
    spark, as_if_large, hot_value
):
    rng = random.Random(1)
    values = [rng.random() for _ in range(2001)] + [hot_value] * 1000
    actual = exact_median_values(make_values_df(spark, values, "double"), ["x"])
    assert actual == {"x": statistics.median_low(values)}


def test_drop_outliers_keeps_boundary_values(spark):
    df = make_values_df(spark, [2, 3, 60, 120, 121, None], "int")
    assert collect_column(drop_outliers(df, ["x"]), "x") == [3, 60, 120]


def test_merged_partial_moments_match_full_dataset(spark):
    df = make_values_df(
        spark, [1e9 + 1, 1e9 + 2, None, 1e9 + 4, 1e9 + 9, math.nan], "double"
    )
    first, second = (
        column_moments(df.where(f"id % 2 = {n}"), ["x"])["x"] for n in (0, 1)
    )
    assert ((first + second).count, (first + second).missing) == (4, 2)
    assert (first + second).stddev == pytest.approx(statistics.stdev([1, 2, 4, 9]))
    filled = (first + second).filled_with(1e9)
    assert filled.stddev == pytest.approx(statistics.stdev([1, 2, 4, 9, 0, 0]))


def test_constant_column_standardizes_to_zero_despite_rounding(spark):
    df = make_values_df(spark, [0.1] * 7 + [None], "double")
    standardizer = Standardizer.fit(df, ["x"])
    assert (
        collect_column(df.select("id", standardizer.vector()), "scaled_features")
        == [[0.0]] * 8
    )
    assert Standardizer.from_frame(standardizer.to_frame(spark)) == standardizer


def test_redundant_column_maps_to_first_correlated_column_even_if_also_dropped(spark):
    rng = random.Random(2)
    points = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(2000)]
    angles = [0.0, 0.45, 0.9 + math.pi]
    rows = [
        (*(1e9 + x * math.cos(a) + y * math.sin(a) for a in angles), 3.0)
        for x, y in points
    ]
    df = create_small_df(spark, rows, "a double, b double, c double, constant double")
    correlations = Correlations.of(df, df.columns)
    assert correlations.redundant() == {"b": "a", "c": "b"}
    _, b, c, _ = zip(*rows)
    assert correlations.values["c", "b"] == pytest.approx(
        statistics.correlation(b, c), abs=1e-9
    )


def test_ranks_are_consecutive_across_partitions(spark, as_if_large):
    rng = random.Random(3)
    values = [rng.choice([7, rng.randrange(1000)]) for _ in range(3000)]
    ranked = with_rank(
        make_values_df(spark, values, "int"), [F.desc("x"), "id"], "rank"
    )
    expected = sorted(range(3000), key=lambda row_id: (-values[row_id], row_id))
    assert [(row.rank, row.id) for row in ranked.orderBy("rank").collect()] == list(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_distributes_hot_keys_and_matches_plain_join(spark, as_if_large, how):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END")
    skewed_df = spark.range(6000).withColumn("key", join_key)
    lookup_df = spark.range(3000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined = lookup(
        skewed_df,
        materialize_and_measure(lookup_df, "test"),
        ["key"],
        spread_by="id",
        how=how,
    )
    assert_same_table(joined, skewed_df.join(lookup_df, "key", how))
    hot_key_df = joined.withColumn("task", F.spark_partition_id()).where("key = 5")
    assert hot_key_df.groupBy("task").count().agg(F.max("count")).first()[0] < 2000 / 3


def test_broadcast_size_estimate_includes_string_length(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "1kb")
    assert materialize_and_measure(
        make_values_df(spark, ["short", None], "string"), "test"
    ).fits_broadcast()
    assert not materialize_and_measure(
        make_values_df(spark, ["long" * 300], "string"), "test"
    ).fits_broadcast()


def test_vocabulary_indexes_high_cardinality_column(spark):
    values = ["common"] * 2000 + [f"note {n:05d}" for n in range(4000)] + [None]
    df = make_values_df(spark, values, "string")
    indexed = Vocabulary.fit(df, ["x"]).with_indexes(df, "id")
    assert collect_column(indexed, "x_index") == [0] * 2000 + list(range(1, 4002))


def test_one_hot_encodes_unseen_and_last_categories_as_zeros(spark):
    vocabulary = Vocabulary.fit(
        make_values_df(spark, ["b", "c", "c", "a"], "string"), ["x"]
    )
    df = make_values_df(spark, ["c", "a", "b", "new", None], "string")
    encoded = vocabulary.with_one_hot(df, "id")
    assert collect_column(encoded, "x_vec") == [[1, 0], [0, 1], [0, 0], [0, 0], [0, 0]]


def test_imputation_scaling_and_encoding_match_mllib(spark, small_dir):
    loans = read_table(spark, small_dir, "loans").where("employment_type != ''")
    filled_columns = [f"{name}_filled" for name in NUMERICS]
    stages = [
        feature.Imputer(inputCols=NUMERICS, outputCols=filled_columns),
        feature.VectorAssembler(inputCols=filled_columns, outputCol="numbers"),
        feature.StandardScaler(inputCol="numbers", outputCol="standard", withMean=True),
        feature.MinMaxScaler(inputCol="numbers", outputCol="unit"),
        feature.StringIndexer(inputCol="employment_type", outputCol="index"),
        feature.OneHotEncoder(inputCol="index", outputCol="slots"),
    ]
    expected = Pipeline(stages=stages).fit(loans).transform(loans)
    array_columns = [
        vector_to_array(name).alias(name) for name in ("standard", "unit", "slots")
    ]

    encoded = Vocabulary.fit(loans, ["employment_type"]).with_one_hot(
        loans, "record_id"
    )
    actual = with_min_max_scaled(
        with_mean_filled(encoded, NUMERICS), filled_columns
    ).select(
        "record_id",
        Standardizer.fit(loans, NUMERICS, keep_integers=True)
        .vector()
        .alias("standard"),
        F.array(*(f"{name}_scaled" for name in filled_columns)).alias("unit"),
        F.col("employment_type_vec").alias("slots"),
    )
    assert_same_table(actual, expected.select("record_id", *array_columns))


def scored_rows(spark, score_fns):
    rng = random.Random(4)
    rows = [
        (model, score_fn(risk := rng.random()), int(rng.random() < risk / 2))
        for model, score_fn in score_fns.items()
        for _ in range(1500)
    ]
    return create_small_df(spark, rows, "model string, p_default double, defaulted int")


def test_exact_and_approximate_roc_auc_match_pairwise_auc(spark, as_if_large):
    score_fns = {
        "spread": lambda risk: risk,
        "tied": lambda risk: round(risk, 1),
        "crowded": lambda risk: 0.3 + risk * 1e-9,
    }
    scored = scored_rows(spark, score_fns)
    exact = {
        row.model: row.roc_auc for row in metrics.roc_auc(scored, ["model"]).collect()
    }
    approx = {
        row.model: row.roc_auc
        for row in metrics.approx_roc_auc(scored, ["model"]).collect()
    }
    for model, group in scored.toPandas().groupby("model"):
        expected = pairwise_auc(group.defaulted, group.p_default)
        assert exact[model] == pytest.approx(expected, abs=1e-12)
        assert approx[model] == pytest.approx(expected, abs=0.002)


def test_evaluate_stays_exact_when_repartitioned_by_scores_per_task(spark, monkeypatch):
    score_fns = {"spread": lambda risk: risk, "tied": round, None: lambda risk: 0.3}
    scored = scored_rows(spark, score_fns)
    totals = {"high": F.count_if(F.col("p_default") > 0.9)}
    expected = metrics.evaluate(scored, ["model"], totals=totals).collect()

    monkeypatch.setattr(metrics, "SCORES_PER_TASK", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    actual = metrics.evaluate(scored, ["model"], totals=totals)
    partition_counts = re.findall(r"(\d+)\), REPARTITION_BY_NUM", physical_plan(actual))
    assert partition_counts == ["45"] * 3
    assert set(actual.collect()) == set(expected) and len(expected) == 3


def test_metrics_match_mllib_evaluators(spark):
    scored = scored_rows(spark, {"only": lambda risk: risk})
    actual = metrics.evaluate(scored, by=[]).first()
    predictions = scored.withColumn(
        "prediction", prediction("p_default").cast("double")
    )
    for column, mllib_metric in [
        ("accuracy", "accuracy"),
        ("weighted_precision", "weightedPrecision"),
        ("weighted_recall", "weightedRecall"),
        ("weighted_f1", "f1"),
    ]:
        evaluator = MulticlassClassificationEvaluator(
            labelCol="defaulted", metricName=mllib_metric
        )
        assert actual[column] == pytest.approx(evaluator.evaluate(predictions))
    auc_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="p_default", labelCol="defaulted"
    )
    assert actual.roc_auc == pytest.approx(
        auc_evaluator.setNumBins(0).evaluate(predictions)
    )


def test_decision_threshold_is_inclusive_only_for_ensemble(spark):
    df = make_values_df(spark, [0.5, None], "double")
    verdicts = df.select(verdict(prediction("x")), verdict(ensemble_prediction("x")))
    assert [tuple(row) for row in verdicts.collect()] == [
        ("repaid", "did not repay"),
        (None, None),
    ]


@pytest.mark.parametrize(
    "as_vector", [F.lit, lambda values: [F.lit(x) for x in values]]
)
def test_distances_accept_arrays_and_column_lists(spark, as_vector):
    a, b = as_vector([1, 2, 2]), as_vector([4, 6, 2])
    actual = spark.range(1).select(
        vectors.cosine_similarity(a, b),
        vectors.manhattan_distance(a, b),
        vectors.euclidean_distance(a, b),
        vectors.minkowski_distance(a, b),
        vectors.minkowski_distance(a, b, order=1),
    )
    assert list(actual.first()) == pytest.approx(
        [20 / 3 / 56**0.5, 7, 5, 91 ** (1 / 3), 7]
    )


def test_distance_is_null_for_mismatched_array_lengths(spark):
    distance = vectors.euclidean_distance(F.lit([1, 2]), F.lit([1, 2, 3]))
    assert spark.range(1).select(distance).first()[0] is None
