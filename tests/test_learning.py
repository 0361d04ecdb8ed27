"""Tests for the ML models: holdout accuracy, data leakage and fallbacks for empty or constant training data."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    bar,
    day,
    make_df,
    history,
    collect_sorted_rows,
    run_sql,
)
from tickerloom.analytics.crosscheck import WITH_SERIES_SQL
from tickerloom.learning.anomalies import (
    adjust_for_splits,
    price_anomaly_scores,
    score_bars,
    split_adjusted_prices,
)
from tickerloom.learning.clusters import symbol_risk_clusters, with_cluster
from tickerloom.learning.direction import FEATURES as DIRECTION_FEATURES
from tickerloom.learning.direction import (
    build_direction_examples,
    evaluate_direction,
    next_day_direction_model,
    predict_direction,
    train_direction,
)
from tickerloom.learning.headlines import (
    evaluate_scorer,
    headline_score_model,
    score_headlines,
    train_scorer,
)
from tickerloom.learning.sectors import sector_classifier, predict_sectors
from tickerloom.learning.training import HOLD_OUT_FROM
from tickerloom.learning.volatility import FEATURES as VOLATILITY_FEATURES
from tickerloom.learning.volatility import (
    evaluate_forecaster,
    forecast_volatility,
    train_forecaster,
    build_volatility_examples,
    volatility_forecast_model,
)
from tickerloom.quality.checks import ACCEPTED_SECTORS
from tickerloom.sources.tables import read_table, read_tables

BEFORE_ALL_DATA = day(-999)


def root_mean_square(errors) -> float:
    return np.sqrt(np.mean(errors**2))


def test_headline_scorer_beats_mean_baseline(spark, small_dir):
    scored_pdf = headline_score_model(spark, small_dir).toPandas()
    train_mean_sql = f"SELECT avg(sentiment_score) FROM news_sentiment WHERE date < '{HOLD_OUT_FROM}'"
    [(train_mean,)] = collect_sorted_rows(run_sql(small_dir, train_mean_sql))
    rmse = root_mean_square(scored_pdf.predicted_score - scored_pdf.actual_score)
    assert rmse < 0.4 * root_mean_square(scored_pdf.actual_score - train_mean)


def test_saved_scorer_ignores_holdout_labels_and_handles_unseen_text(
    spark, odd_dir, tmp_path
):
    news = read_table(spark, odd_dir, "news_sentiment")
    scored = evaluate_scorer(news, str(tmp_path / "first"))
    holdout_sql = f"SELECT headline, avg(sentiment_score) AS actual_score FROM news_sentiment WHERE date >= '{HOLD_OUT_FROM}'"
    assert_matches_sql(
        scored.drop("predicted_score"), odd_dir, f"{holdout_sql} GROUP BY ALL"
    )

    relabelled = news.withColumn(
        "sentiment_score", F.expr(f"IF(date >= '{HOLD_OUT_FROM}', 1, sentiment_score)")
    )
    evaluate_scorer(relabelled, str(tmp_path / "second"))
    model = PipelineModel.load(str(tmp_path / "second"))
    assert_same_rows(score_headlines(model, scored.drop("predicted_score")), scored)
    unseen = score_headlines(
        model,
        make_df(spark, [("",), ("zzz 未知",), ("wins " * 9999,)], "headline string"),
    )
    assert all(-1 <= row.predicted_score <= 1 for row in unseen.collect())


def test_direction_model_auc_beats_random_baseline(spark, small_dir):
    predictions = next_day_direction_model(spark, small_dir).toPandas()
    up, down = (
        predictions.probability_up[predictions.went_up == label].to_numpy()
        for label in (True, False)
    )
    assert (up[:, None] > down).mean() > 0.58


def test_direction_examples_require_news_and_next_bar(spark, odd_dir):
    predictions = next_day_direction_model(spark, odd_dir)
    expected_sql = f"""{WITH_SERIES_SQL}
        SELECT b.symbol, b.date, n.close_price > b.close_price AS went_up
        FROM (FROM bars SEMI JOIN news_sentiment USING (symbol, date)) b
        JOIN bars n ON n.symbol = b.symbol AND n.bar = b.bar + 1 WHERE b.date >= '{HOLD_OUT_FROM}'"""
    assert_matches_sql(
        predictions.where("probability_up BETWEEN 0 AND 1").drop("probability_up"),
        odd_dir,
        expected_sql,
    )


def test_volatility_forecast_beats_trailing_month_baseline(spark, large_dir):
    pdf = volatility_forecast_model(spark, large_dir).toPandas()
    errors = pdf.forecast - pdf.future_volatility
    naive_errors = pdf.past_volatility - pdf.future_volatility
    assert errors.abs().mean() < 0.9 * naive_errors.abs().mean()
    assert root_mean_square(errors) < 0.9 * root_mean_square(naive_errors)


def test_volatility_examples_require_full_trailing_and_forward_windows(spark, odd_dir):
    expected_sql = f"""{WITH_SERIES_SQL}
        SELECT symbol, date, stddev_samp(daily_return) OVER (series ROWS 20 PRECEDING) AS past_volatility,
               stddev_samp(daily_return) OVER (series ROWS BETWEEN 1 FOLLOWING AND 21 FOLLOWING) AS future_volatility
        FROM moves WINDOW series AS (PARTITION BY symbol ORDER BY date)
        QUALIFY count(*) OVER (series ROWS BETWEEN 20 PRECEDING AND 21 FOLLOWING) = 42 AND date >= '{HOLD_OUT_FROM}'"""
    forecasts = volatility_forecast_model(spark, odd_dir).where(
        "forecast BETWEEN 0 AND 1"
    )
    assert_matches_sql(forecasts.drop("forecast"), odd_dir, expected_sql)


def test_features_have_no_lookahead_bias(spark, odd_dir):
    is_past = F.col("date") <= day(0)
    news, prices = read_tables(spark, odd_dir, "news_sentiment", "stock_prices")
    past_news = news.where(is_past)
    past_prices = prices.where(is_past)
    for all_examples, past_examples, features in [
        (
            build_direction_examples(news, prices),
            build_direction_examples(past_news, past_prices),
            DIRECTION_FEATURES,
        ),
        (
            build_volatility_examples(prices),
            build_volatility_examples(past_prices),
            VOLATILITY_FEATURES,
        ),
    ]:
        columns = ["symbol", "date", *features]
        assert_same_rows(
            all_examples.where(is_past).select(columns), past_examples.select(columns)
        )


def test_models_fall_back_to_baseline_on_empty_or_constant_training_data(
    spark, odd_dir, tmp_path
):
    news, prices = read_tables(spark, odd_dir, "news_sentiment", "stock_prices")
    for result, baseline_condition in [
        (
            evaluate_scorer(news, str(tmp_path / "a"), BEFORE_ALL_DATA),
            "predicted_score = 0",
        ),
        (
            evaluate_direction(news, prices, str(tmp_path / "b"), BEFORE_ALL_DATA),
            "probability_up = 0.5",
        ),
        (
            evaluate_direction(
                news, prices.where("symbol = 'FLAT'"), str(tmp_path / "c")
            ),
            "probability_up = 0.5",
        ),
        (
            evaluate_forecaster(prices, str(tmp_path / "d"), BEFORE_ALL_DATA),
            "forecast = past_volatility",
        ),
        (
            evaluate_forecaster(prices.where("symbol = 'FLAT'"), str(tmp_path / "e")),
            "forecast = 0",
        ),
        (
            evaluate_scorer(
                news.withColumn("sentiment_score", F.lit(0.0)), str(tmp_path / "f")
            ),
            "predicted_score = 0",
        ),
    ]:
        assert_same_rows(result.selectExpr(baseline_condition).distinct(), [(True,)])


def test_models_predict_label_mean_for_constant_features(spark):
    labels = make_df(
        spark,
        [("A", day(0), True), ("A", day(1), False)],
        "symbol string, date date, went_up boolean",
    )
    examples = labels.selectExpr(
        "*",
        "'123' AS headline",
        "IF(went_up, 0.5D, -0.5D) AS sentiment_score",
        "0D AS past_volatility",
        "IF(went_up, 0.01D, 0.03D) AS future_volatility",
        *[f"0D AS {feature}" for feature in DIRECTION_FEATURES + VOLATILITY_FEATURES],
    )
    assert score_headlines(
        train_scorer(examples), examples
    ).first().predicted_score == pytest.approx(0)
    assert predict_direction(
        train_direction(examples), examples
    ).first().probability_up == pytest.approx(0.5)
    assert forecast_volatility(
        train_forecaster(examples), examples
    ).first().forecast == pytest.approx(0.02)


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_risk_clustering_produces_five_compact_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clustered = symbol_risk_clusters(spark, data_dir)
    features_sql = f"""{WITH_SERIES_SQL}
        SELECT symbol, avg(abs(daily_return)) AS mean_move,
               avg(close_price * volume) FILTER (volume > 0) AS mean_traded_value
        FROM bars GROUP BY symbol HAVING count(*) > 60 AND mean_move > 0 AND mean_traded_value > 0"""
    assert_matches_sql(clustered.drop("cluster"), data_dir, features_sql)

    pdf = clustered.toPandas()
    log_features = np.log(pdf[["mean_move", "mean_traded_value"]])
    points = (log_features - log_features.mean()) / log_features.std()
    centroids = points.groupby(pdf.cluster).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == pdf.cluster).mean() >= 0.98
    assert (
        squared_distances[pdf.index, pdf.cluster].sum()
        <= 0.4 * (points**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "moves", [[1.0], [1.0, 2.0], [1.0, 1.000001, 1.001, 2.0, 900.0]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, moves):
    rows = [(f"S{n}", move, 5.0) for n, move in enumerate(moves + moves[:1] * 200)]
    clustered = with_cluster(
        make_df(
            spark, rows, "symbol string, mean_move double, mean_traded_value double"
        )
    )
    assert {row.cluster for row in clustered.collect()} == set(range(len(moves)))


def test_sector_classifier_is_accurate_without_label_leakage(spark, large_dir):
    prices, companies = read_tables(spark, large_dir, "stock_prices", "dim_metadata")
    predictions = predict_sectors(prices, companies).toPandas()
    holdout = predictions[predictions.role == "test"]
    assert (holdout.predicted_sector == holdout.known_sector).mean() > 0.8

    relabelled = F.when(F.col("symbol").isin(*holdout.symbol), "ENERGY").otherwise(
        F.col("sector")
    )
    rerun = predict_sectors(prices, companies.withColumn("sector", relabelled))
    assert_same_rows(
        rerun.select("symbol", "predicted_sector"),
        zip(predictions.symbol, predictions.predicted_sector),
    )


def test_every_fifth_labelled_symbol_is_held_out(spark, odd_dir):
    expected_sql = f"""{WITH_SERIES_SQL}
        SELECT symbol,
               CASE WHEN known_sector IS NULL THEN 'unlabelled'
                    WHEN count(known_sector) OVER (ORDER BY symbol) % 5 = 0 THEN 'test' ELSE 'train' END AS role,
               known_sector, 'Technology' AS predicted_sector
        FROM (SELECT symbol, if(sector IN {ACCEPTED_SECTORS}, sector, NULL) AS known_sector
              FROM moves GROUP BY ALL HAVING count(*) >= 60)"""
    assert_matches_sql(sector_classifier(spark, odd_dir), odd_dir, expected_sql)


def generate_random_walk() -> np.ndarray:
    rng = random.Random(5)
    return 100 * np.cumprod([rng.lognormvariate(0, 0.01) for _ in range(200)])


def make_bars_with_anomalies(
    symbol: str, closes: np.ndarray, splits: dict[int, float], bad_print_days: list[int]
) -> list[tuple]:
    """Build bars with synthetic anomalies: unadjusted splits, which also scale volume, and 10x bad prints."""
    rng = random.Random(symbol)
    split_factors = np.ones(len(closes))
    for start, ratio in splits.items():
        split_factors[start:] *= ratio
    return [
        bar(
            symbol,
            n,
            close / factor * (10 if n in bad_print_days else 1),
            round(1e6 * factor * rng.uniform(0.8, 1.25)),
        )
        for n, (close, factor) in enumerate(
            zip(closes.tolist(), split_factors.tolist())
        )
    ]


@pytest.fixture
def planted(spark):
    """Return a random walk with a real crash, and its bars with a 10x bad print and 2-for-1 and 1-for-5 splits."""
    closes = generate_random_walk()
    closes[120:] *= 0.7
    return closes, make_df(
        spark,
        make_bars_with_anomalies("A", closes, {80: 2, 160: 0.2}, [40])
        + history("FLAT", [3.0] * 30),
        "stock_prices",
    )


def test_split_adjustment_requires_persistent_jump_and_matching_volume(spark):
    closes = generate_random_walk()
    rows = make_bars_with_anomalies(
        "CRASH", closes * np.where(np.arange(200) < 100, 1, 0.53), {}, []
    )
    for symbol, days in {"FIRST": [0], "LAST": [199], "TWICE": [100, 101]}.items():
        rows += make_bars_with_anomalies(symbol, closes, {}, days)
    for symbol, ratio in {"3FOR2": 1.5, "7FOR1": 7, "1FOR8": 0.125}.items():
        rows += make_bars_with_anomalies(symbol, closes, {100: ratio}, [])
    prices = make_df(spark, rows, "stock_prices")
    assert_same_rows(
        score_bars(prices).where("is_anomaly").select("symbol", "date", "verdict"),
        [
            ("CRASH", day(100), "jump"),
            ("FIRST", day(0), "bad_print"),
            ("LAST", day(199), "unconfirmed"),
            *(("TWICE", day(n), "bad_print") for n in (100, 101)),
            *((symbol, day(100), "split") for symbol in ("3FOR2", "7FOR1", "1FOR8")),
        ],
    )
    adjusted_counts = (
        adjust_for_splits(prices)
        .where("split_factor != 1")
        .groupBy("symbol", "split_factor")
        .count()
    )
    assert_same_rows(
        adjusted_counts,
        [("3FOR2", 1.5, 100), ("7FOR1", 7.0, 100), ("1FOR8", 0.125, 100)],
    )


def test_injected_anomalies_are_detected_and_classified(planted):
    anomalies = (
        score_bars(planted[1])
        .where("is_anomaly")
        .select("date", "verdict", "split_ratio")
    )
    assert_same_rows(
        anomalies,
        [
            (day(40), "bad_print", None),
            (day(80), "split", 2.0),
            (day(120), "jump", None),
            (day(160), "split", 0.2),
        ],
    )


def test_split_adjustment_recovers_original_price_series(planted):
    closes, prices = planted
    adjusted = adjust_for_splits(prices).where(f"symbol = 'A' AND date != '{day(40)}'")
    expected = [(day(n), 2.5 * close) for n, close in enumerate(closes) if n != 40]
    assert_same_rows(adjusted.select("date", "adjusted_close"), expected)


def test_valid_bars_have_finite_scores_and_all_bars_have_split_factors(spark, odd_dir):
    valid_bars_sql = """SELECT symbol, date, close_price FROM stock_prices
               WHERE close_price > 0 AND (least(open_price, high, low, volume) < 0 OR high < low) IS NOT TRUE"""
    scored = price_anomaly_scores(spark, odd_dir).where(
        "anomaly_score BETWEEN 0 AND 1e6"
    )
    assert_matches_sql(
        scored.select("symbol", "date", "close_price"), odd_dir, valid_bars_sql
    )
    adjusted = split_adjusted_prices(spark, odd_dir).where("split_factor > 0")
    assert_matches_sql(
        adjusted.select("symbol", "date"),
        odd_dir,
        "SELECT symbol, date FROM stock_prices",
    )
