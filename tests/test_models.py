"""Model tests for holdout accuracy, data leakage, and behaviour on small training sets."""

import itertools
import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, when

from tests.brute_force import select
from tests.builders import (
    JELLY,
    PUDDING,
    time_fields,
    make_baskets_df,
    record,
    make_records_df,
)
from tests.compare import assert_same_rows
from tillroll.functions import sale_date
from tillroll.models import queries
from tillroll.models.buyers import buyer_age_model, buyer_sex_model
from tillroll.models.categories import item_category_model
from tillroll.models.dayparts import item_hour_clusters
from tillroll.models.demand import daily_demand_forecast
from tillroll.models.missions import shopping_missions
from tillroll.models.queries import CUTOFF, FORECAST_START
from tillroll.models.recommendations import Recommender
from tillroll.sources.tables import receipt_rows

HOLDOUT_TIME_FIELDS = time_fields("2024-11-01")


def held_out_receipts(
    data_path: str, label_col: str, valid_labels: str
) -> tuple[Counter, list[tuple]]:
    """Return the training label counts and a (receipt_id, label) pair for every other receipt."""
    rows = select(
        data_path,
        f"""SELECT receipt_id, min(sale_date), list({label_col}) FROM records
            WHERE receipt_id <> '' GROUP BY receipt_id""",
    )
    train_counts, holdout = Counter(), []
    for receipt_id, day, values in rows:
        label = (
            values[0]
            if len(set(values)) == 1 and values[0] in list(valid_labels)
            else None
        )
        if label and day and day < CUTOFF:
            train_counts[label] += 1
        else:
            holdout.append((receipt_id, label))
    return train_counts, holdout


def overwrite_from_date(df, start_date: date, column: str, value: str):
    return df.withColumn(
        column, when(sale_date() >= start_date, value).otherwise(col(column))
    )


class TestBuyers:
    def test_sex_model_meets_auc_threshold(self, spark, data_dir):
        rows = queries.buyer_sex_model(spark, data_dir).collect()
        _, holdout = held_out_receipts(data_dir, "buyer_sex", "12")
        assert_same_rows([row[:2] for row in rows], holdout)
        assert all(
            row.predicted_sex == ("2" if row.p_female >= 0.5 else "1") for row in rows
        )
        male_scores, female_scores = (
            [row.p_female for row in rows if row.recorded_sex == label]
            for label in "12"
        )
        auc = (np.sign(np.subtract.outer(female_scores, male_scores)).mean() + 1) / 2
        assert auc >= 0.67

    def test_age_model_beats_class_prior_log_loss(self, spark, data_dir):
        train_counts, holdout = held_out_receipts(data_dir, "buyer_age", "1234")
        rows = queries.buyer_age_model(spark, data_dir).collect()
        assert_same_rows([row[:2] for row in rows], holdout)
        labelled = [row for row in rows if row.recorded_age]
        loss = -sum(math.log(row[f"p_{row.recorded_age}"]) for row in labelled)
        baseline_loss = -sum(
            math.log(train_counts[row.recorded_age] / train_counts.total())
            for row in labelled
        )
        assert loss <= 0.93 * baseline_loss

    def test_edge_case_receipts_get_valid_probabilities(self, spark, awkward_dir):
        rows = queries.buyer_age_model(spark, awkward_dir).collect()
        _, holdout = held_out_receipts(awkward_dir, "buyer_age", "1234")
        assert_same_rows([row[:2] for row in rows], holdout)
        for row in rows:
            probabilities = row[2:6]
            assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)
            assert row.predicted_age == str(probabilities.index(max(probabilities)) + 1)

    def test_holdout_labels_do_not_leak_into_predictions(self, spark):
        def predict(holdout_label):
            train_rows = [
                record(receipt_id=f"e{n}", item_name="ab"[n % 2], buyer_sex="12"[n % 2])
                for n in range(60)
            ]
            holdout_rows = [
                record(
                    receipt_id=name,
                    item_name=name,
                    buyer_sex=holdout_label,
                    **HOLDOUT_TIME_FIELDS,
                )
                | {"buyer_age": holdout_label}
                for name in ("a", "b", "unseen")
            ]
            result = buyer_sex_model(
                make_records_df(spark, train_rows + holdout_rows), CUTOFF
            )
            return dict(result.select("receipt_id", "p_female").collect())

        predictions = predict("1")
        assert predictions["a"] < predictions["unseen"] < predictions["b"]
        assert predict("2") == pytest.approx(predictions)

    def test_item_on_single_receipt_is_used_as_feature(self, spark):
        train_rows = [
            record(receipt_id=label, item_name=label, buyer_sex=label) for label in "12"
        ]
        holdout_rows = [
            record(receipt_id=f"later {label}", item_name=label, **HOLDOUT_TIME_FIELDS)
            for label in "12"
        ]
        rows = sorted(
            buyer_sex_model(
                make_records_df(spark, train_rows + holdout_rows), CUTOFF
            ).collect()
        )
        assert rows[0].p_female < 0.5 < rows[1].p_female

    @pytest.mark.parametrize("model", [buyer_sex_model, buyer_age_model])
    def test_limiting_driver_features_preserves_probabilities(
        self, spark, monkeypatch, model
    ):
        rng = random.Random(1)
        rows = []
        for n in range(500):
            labels = {"buyer_sex": "12"[n % 2], "buyer_age": "1234"[n % 4]}
            for _ in range(2):
                item = rng.choice([rng.randrange(40), 4 * rng.randrange(10) + n % 4])
                rows.append(record(receipt_id=f"e{n}", item_name=str(item), **labels))
        rows += [
            record(receipt_id=f"l{n}", item_name=str(n), **HOLDOUT_TIME_FIELDS)
            for n in range(41)
        ]
        records = make_records_df(spark, rows)
        expected = sorted(model(records, CUTOFF).collect())
        fitted_models = []
        original_fit = LogisticRegression.fit
        monkeypatch.setattr(
            LogisticRegression,
            "fit",
            lambda *args: fitted_models.append(original_fit(*args))
            or fitted_models[-1],
        )
        actual = sorted(model(records, CUTOFF, common=10).collect())
        assert [fitted_model.numFeatures for fitted_model in fitted_models] == [10]
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        for row, expected_row in zip(actual, expected):
            assert row[2:-1] == pytest.approx(expected_row[2:-1], abs=0.003)

    @pytest.mark.parametrize("earlier_flags", ["", "3", "13", "1133333"])
    def test_small_training_set_yields_valid_probabilities(self, spark, earlier_flags):
        train_rows = [
            record(receipt_id=f"e{n}", buyer_age=label)
            for n, label in enumerate(earlier_flags)
        ]
        records = make_records_df(
            spark, [*train_rows, record(receipt_id="later", **HOLDOUT_TIME_FIELDS)]
        )
        [row] = buyer_age_model(records, CUTOFF).collect()
        assert min(row[2:6]) > 0 and sum(row[2:6]) == pytest.approx(1)


class TestCategories:
    @pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
    def test_predicts_category_for_every_unseen_name(self, spark, request, tables):
        data_path = request.getfixturevalue(tables)
        expected = select(
            data_path,
            f"""SELECT item_name, first(category ORDER BY n DESC, category) FILTER (category <> '')
                FROM (
                    SELECT item_name, category, count(*) AS n, min(sale_date) AS first_sold
                    FROM records WHERE item_name <> '' GROUP BY item_name, category)
                GROUP BY item_name
                HAVING count(*) FILTER (category <> '' AND first_sold < '{CUTOFF}') = 0""",
        )
        rows = queries.item_category_model(spark, data_path).collect()
        assert_same_rows([row[:2] for row in rows], expected)
        assert all(row.predicted_category for row in rows)

    def test_meets_accuracy_threshold_on_unseen_names(self, spark, data_dir):
        labelled = queries.item_category_model(spark, data_dir).dropna().collect()
        num_correct = sum(
            row.predicted_category == row.recorded_category for row in labelled
        )
        assert num_correct >= 0.9 * len(labelled) > 0

    def test_uses_only_item_names_and_training_categories(self, spark):
        train_categories = {
            "焼きプリン": PUDDING,
            "生プリン": PUDDING,
            "桃ゼリー": JELLY,
        }
        rows = [
            record(item_name=name, category=category)
            for name, category in train_categories.items()
        ]
        rows += [
            record(item_name=n, category="new", **HOLDOUT_TIME_FIELDS)
            for n in ("梅ｾﾞﾘｰ", "?", " ", "生プリン")
        ]
        assert_same_rows(
            item_category_model(make_records_df(spark, rows), CUTOFF).collect(),
            [("梅ｾﾞﾘｰ", "new", JELLY), ("?", "new", PUDDING), (" ", "new", PUDDING)],
        )


class TestForecast:
    def test_beats_seasonal_naive_and_mean_baselines(self, spark, large_data_dir):
        sales = select(
            large_data_dir,
            """SELECT sale_date, category, sum(units)::DOUBLE FROM records
               WHERE category <> '' AND sale_date IS NOT NULL AND units IS NOT NULL GROUP BY ALL""",
        )
        daily = pd.DataFrame(sales).pivot(index=0, columns=1, values=2)
        daily = daily.reindex(pd.date_range(daily.index.min(), "2024-12-31").date)
        training = (
            daily[daily.index < FORECAST_START].dropna(axis=1, how="all").fillna(0)
        )
        actual = (
            daily.loc[daily.index >= FORECAST_START, training.columns]
            .fillna(0)
            .to_numpy()
        )

        result = queries.daily_demand_forecast(spark, large_data_dir).toPandas()
        pivoted = result.pivot(index="sale_date", columns="category")
        assert (pivoted["actual_count"].to_numpy() == actual).all()
        error = np.abs(pivoted["forecast_count"].to_numpy() - actual).sum()
        assert (
            error
            <= 0.8 * np.abs(np.tile(training.to_numpy()[-7:], (4, 1)) - actual).sum()
        )
        assert error < np.abs(training.mean().to_numpy() - actual).sum()

    def test_ignores_holdout_sales_and_stays_non_negative_with_returns(
        self, spark, awkward_dir
    ):
        def run_forecast(df):
            return (
                daily_demand_forecast(df, FORECAST_START).drop("actual_count").collect()
            )

        records = receipt_rows(spark, awkward_dir)
        rows = run_forecast(records)
        assert rows and all(0 <= row.forecast_count < math.inf for row in rows)
        assert_same_rows(
            run_forecast(
                overwrite_from_date(records, FORECAST_START, "item_count", "99")
            ),
            rows,
        )

    @pytest.mark.parametrize("days_on_sale", [20, 364, 380])
    def test_category_launch_is_not_treated_as_seasonality(self, spark, days_on_sale):
        days = [
            FORECAST_START - timedelta(offset + 1) for offset in range(days_on_sale)
        ]
        rows = [
            record(**time_fields(day.isoformat()), item_count="1000") for day in days
        ]
        rows.append(record(**time_fields("2023-01-01"), category=JELLY))
        forecast = daily_demand_forecast(make_records_df(spark, rows), FORECAST_START)
        pudding_rows = forecast.where(forecast.category == PUDDING).collect()
        assert [row.forecast_count for row in pudding_rows] == pytest.approx(
            [1000] * 28, rel=0.01
        )

    def test_learns_weekly_seasonality(self, spark):
        days = [FORECAST_START + timedelta(offset) for offset in range(-100, 28)]
        rows = [
            record(
                **time_fields(day.isoformat()),
                item_count="3000" if day.weekday() == 5 else "1000",
            )
            for day in days
        ]
        for row in daily_demand_forecast(
            make_records_df(spark, rows), FORECAST_START
        ).collect():
            assert row.forecast_count == pytest.approx(row.actual_count, rel=0.03)


class TestHourClusters:
    def test_clusters_are_compact_ordered_and_deterministic(
        self, spark, data_dir, tmp_path
    ):
        item_hours = select(
            data_dir,
            """SELECT item_name, list(sale_hour::INTEGER) FROM records
               WHERE item_name <> '' AND regexp_full_match(sale_hour, '[01]?[0-9]|2[0-3]')
               GROUP BY item_name HAVING count(*) >= 20 ORDER BY item_name""",
        )
        profiles = np.array(
            [np.bincount(hours, minlength=24) / len(hours) for _, hours in item_hours]
        )
        rows = sorted(queries.item_hour_clusters(spark, data_dir).collect())
        assert [row[:2] for row in rows] == [
            (name, len(hours)) for name, hours in item_hours
        ]

        labels = np.array([row.cluster_no for row in rows])
        assert list(dict.fromkeys(labels)) == [1, 2, 3, 4, 5, 6]
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in range(1, 7)]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(rows)), labels - 1]
        assert [row.distance for row in rows] == pytest.approx(assigned_distances)
        assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
        assert (assigned_distances**2).sum() <= 0.7 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()

        shuffled = receipt_rows(spark, data_dir).repartition(5)
        assert_same_rows(item_hour_clusters(shuffled, str(tmp_path)).collect(), rows)
        stored = spark.read.parquet(str(tmp_path)).orderBy("cluster_no").collect()
        assert np.allclose([row.mean_profile for row in stored], centroids)

    @pytest.mark.parametrize("names", ["a", "abc"])
    def test_identical_profiles_form_one_cluster(self, spark, tmp_path, names):
        rows = [
            record(item_name=n, sale_hour=h)
            for n in names
            for h in ("8", "08", "24", None)
        ]
        result = item_hour_clusters(make_records_df(spark, rows * 10), str(tmp_path))
        assert_same_rows(result.collect(), [(name, 20, 1, 0.0) for name in names])


class TestRecommendations:
    def test_beats_popularity_baseline(self, spark, data_dir):
        hits, baseline_hits = self.checked_hits(spark, data_dir)
        assert hits >= 1.3 * baseline_hits > 0

    def test_edge_case_receipts_get_valid_recommendations(self, spark, awkward_dir):
        self.checked_hits(spark, awkward_dir)

    @staticmethod
    def checked_hits(spark, data_path: str) -> tuple[int, int]:
        """Validate all recommendations and return the model and popularity baseline hit counts."""
        receipts = select(
            data_path,
            """SELECT receipt_id, min(sale_date) AS day,
                   list_sort(list_distinct(list(nullif(item_name, ''))))
               FROM records WHERE receipt_id <> '' GROUP BY receipt_id HAVING day IS NOT NULL""",
        )
        train_counts = Counter(
            name for _, day, names in receipts if day < CUTOFF for name in names
        )
        holdout = {
            key: names
            for key, day, names in receipts
            if day >= CUTOFF and len(names) > 1
        }
        rows = queries.basket_recommendations(spark, data_path).collect()
        assert_same_rows(
            [row[:2] for row in rows], [(k, names[-1]) for k, names in holdout.items()]
        )

        ranking = [name for name, _ in train_counts.most_common()]
        baseline_hits = 0
        for row in rows:
            input_items = holdout[row.receipt_id][:-1]
            assert len(set(row.suggestions)) == len(row.suggestions) == 5
            assert all(
                name in train_counts and name not in input_items
                for name in row.suggestions
            )
            assert row.hit == (row.hidden_item in row.suggestions)
            candidates = (name for name in ranking if name not in input_items)
            baseline_hits += row.hidden_item in itertools.islice(candidates, 5)
        return sum(row.hit for row in rows), baseline_hits

    def test_returns_fewer_items_only_when_candidates_are_exhausted(self, spark):
        training = (
            [["tea", "cake"]] * 30 + [["rice"]] * 35 + [[name] for name in "abcdefgh"]
        )
        recommender = Recommender.fit(make_baskets_df(spark, training))
        all_items = set(itertools.chain(*training))
        baskets = [["tea"], ["unseen"], [*"abcdefg", "tea", "rice"], all_items]
        input_df = make_baskets_df(spark, baskets).select("receipt_id", "item_name")
        assert dict(recommender.suggest(input_df, count=3).collect()) == {
            "r0": ["cake", "rice", "a"],
            "r1": ["rice", "cake", "tea"],
            "r2": ["cake", "h"],
            "r3": [],
        }


class TestMissions:
    def test_recovers_missions_from_synthetic_data(self, spark, tmp_path):
        rng = random.Random(5)
        categories_by_hour = {
            "07": ["coffee", "bread", "yogurt"],
            "20": ["beer", "snacks", "ice"],
        }
        hours = {f"r{i}": rng.choice(list(categories_by_hour)) for i in range(1500)}
        rows = [
            record(receipt_id=receipt_id, sale_hour=hour, category=category)
            for receipt_id, hour in hours.items()
            for category in rng.sample(categories_by_hour[hour], 2)
        ]
        result = shopping_missions(
            make_records_df(spark, rows), str(tmp_path), missions=2
        ).collect()
        actual = {
            (hours[row.receipt_id], row.mission_name.split(" + ")[0]) for row in result
        }
        assert actual == {("07", "morning"), ("20", "evening")}
        assert spark.read.parquet(str(tmp_path)).count() == 2

    def test_high_cardinality_categories_remain_distinct(self, spark, tmp_path):
        rows = [
            record(receipt_id=f"r{i}", sale_hour=hour, category=f"{hour} {i}")
            for i, hour in enumerate(["07", "20"] * 2500)
        ]
        # These receipts have a null hour, so their single category must determine the mission.
        rows += [
            row | {"receipt_id": row["category"], "sale_hour": None} for row in rows
        ]
        result = shopping_missions(
            make_records_df(spark, rows), str(tmp_path), missions=2
        ).collect()
        null_hour_rows = [row for row in result if not row.receipt_id.startswith("r")]
        actual = {
            (row.receipt_id[:2], row.mission_name.split(" + ")[0])
            for row in null_hour_rows
        }
        assert actual == {("07", "morning"), ("20", "evening")}

    @pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
    def test_every_receipt_gets_a_mission_distribution(self, spark, request, tables):
        data_path = request.getfixturevalue(tables)
        rows = queries.shopping_missions(spark, data_path).collect()
        receipts = select(
            data_path, "SELECT DISTINCT receipt_id FROM records WHERE receipt_id <> ''"
        )
        assert_same_rows([row[:1] for row in rows], receipts)
        for row in rows:
            assert sum(row.mix) == pytest.approx(1)
            assert row.mix[(row.mission_no or 1) - 1] == max(row.mix)
