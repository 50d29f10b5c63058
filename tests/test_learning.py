"""Tests for the ML jobs: holdout metrics, label leakage, and prediction coverage on dirty input."""

import random
from collections import Counter, defaultdict
from datetime import date
from statistics import mean, median

import pytest

from tableguard.crosscheck import build_sql
from tableguard.model.tables import (
    AGENT_EQUIPMENT,
    AGENT_KEY,
    EQUIPMENT,
    FIELD_AGENT,
    ITEM_KEY,
    OPERATION_COMPLETED,
    OPERATION_KEY,
    REPORT_TYPE,
)
from tableguard.plans import learning
from tableguard.plans.learning.recommendations import suggest_items
from tableguard.sources.files import read_table
from tests.support.compare import to_multiset, collect_as_map, query_duckdb, to_tuples
from tests.support.messy import generate_messy_tables
from tests.support.tables import with_row_ids, write_tables

CUTOFF = date(2023, 1, 1)
OPERATION_STRUCT = f"struct({', '.join(OPERATION_KEY)})"
AGENT_ITEM_KEY = (*AGENT_KEY, *ITEM_KEY)
OPERATIONS_SQL = f"""
    SELECT {", ".join(OPERATION_KEY)}, status, min(success) FILTER (success IN (0, 1)) AS label,
           max(end_date) - start_date AS days
    FROM ({build_sql("operation_rows")}) WHERE in_operation
    GROUP BY {", ".join(OPERATION_KEY)}, status
    QUALIFY status = min(status) OVER (PARTITION BY {", ".join(OPERATION_KEY)})
"""
REPORTS_SQL = """
    SELECT report_date, title, first(report_type ORDER BY row_id) FROM final_report
    WHERE report_date IS NOT NULL AND title IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def split_train_test_operations(data_dir):
    """Split operations into train and test dicts, indexed by operation key."""
    train, test = {}, {}
    for row in query_duckdb(data_dir, OPERATIONS_SQL).to_pylist():
        is_train = row["status"] == "completed" and row["start_date"] < CUTOFF
        (train if is_train else test)[
            tuple(row[column] for column in OPERATION_KEY)
        ] = row
    return train, test


def is_held_out(record_date):
    return record_date is not None and record_date >= CUTOFF


def read_holdout_metrics(spark, out, result_name):
    return spark.read.parquet(f"{out}/{result_name}_quality/*/part=rows").first()


def test_success_prediction_meets_auc_threshold(spark, data_dir, sample_dir, out):
    scores = collect_as_map(
        learning.predict_operation_success(spark, data_dir, out),
        OPERATION_STRUCT,
        "struct(status, p_success)",
    )
    _, test = split_train_test_operations(data_dir)
    assert {key: score.status for key, score in scores.items()} == {
        key: row["status"] for key, row in test.items()
    }
    assert all(0 <= score.p_success <= 1 for score in scores.values())
    if data_dir == sample_dir:
        pos_scores, neg_scores = (
            [
                scores[key].p_success
                for key, row in test.items()
                if row["label"] == label
            ]
            for label in (1, 0)
        )
        auc = mean(
            (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
        )
        assert auc >= 0.7
        assert read_holdout_metrics(
            spark, out, "success_prediction"
        ).area_under_roc == pytest.approx(auc, abs=0.001)


def test_duration_prediction_beats_median_baseline(spark, data_dir, sample_dir, out):
    predictions = collect_as_map(
        learning.predict_operation_duration(spark, data_dir, out),
        OPERATION_STRUCT,
        "predicted_days",
    )
    train, test = split_train_test_operations(data_dir)
    actual_days = {
        key: row["days"]
        for key, row in test.items()
        if row["status"] == "completed" or row["days"] is None
    }
    assert set(predictions) == set(actual_days)
    assert all(
        isinstance(days, float) and 1 <= days <= 365 for days in predictions.values()
    )
    if data_dir == sample_dir:
        median_days = median(
            row["days"] for row in train.values() if row["days"] in range(1, 366)
        )
        valid_days = {
            key: days for key, days in actual_days.items() if days in range(1, 366)
        }
        mae = mean(abs(days - predictions[key]) for key, days in valid_days.items())
        assert mae <= 0.8 * mean(
            abs(days - median_days) for days in valid_days.values()
        )
        assert read_holdout_metrics(
            spark, out, "duration_prediction"
        ).mean_absolute_error == pytest.approx(mae)


def test_report_classifier_meets_accuracy_threshold(spark, data_dir, sample_dir, out):
    predictions_df = learning.classify_report_type(spark, data_dir, out)
    predictions = collect_as_map(
        predictions_df, "struct(report_date, title)", "struct(status, predicted_type)"
    )
    labels = {
        (report_date, title): label
        for report_date, title, label in to_tuples(query_duckdb(data_dir, REPORTS_SQL))
    }
    held_out = {
        key: "held_out"
        for key, label in labels.items()
        if label in REPORT_TYPE.values and key[0] >= CUTOFF
    }
    unlabelled = {
        key: "unlabelled"
        for key, label in labels.items()
        if label not in REPORT_TYPE.values
    }
    assert {
        key: row.status for key, row in predictions.items()
    } == held_out | unlabelled
    assert all(row.predicted_type in REPORT_TYPE.values for row in predictions.values())
    if data_dir == sample_dir:
        accuracy = mean(
            predictions[key].predicted_type == labels[key] for key in held_out
        )
        assert accuracy >= 0.8
        assert read_holdout_metrics(
            spark, out, "report_type_prediction"
        ).accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize(
    "job",
    [
        learning.predict_operation_success,
        learning.predict_operation_duration,
        learning.classify_report_type,
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, messy_dir, tmp_path, job):
    tables = generate_messy_tables(seed=1)
    swapped_labels = dict(zip(REPORT_TYPE.values, reversed(REPORT_TYPE.values)))
    tables["operation_completed"] = [
        (
            row | {"success": 0, "end_date": date(2024, 3, 3)}
            if is_held_out(row["start_date"])
            else row
        )
        for row in tables["operation_completed"]
    ]
    tables["final_report"] = [
        (
            row | {"report_type": swapped_labels.get(row["report_type"])}
            if is_held_out(row["report_date"])
            else row
        )
        for row in tables["final_report"]
    ]
    assert to_multiset(job(spark, write_tables(tmp_path, **tables))) == to_multiset(
        job(spark, messy_dir)
    )


def test_recommends_up_to_five_new_catalogue_items_per_agent(spark, data_dir):
    def read_distinct_keys(spec, columns):
        return set(
            to_multiset(read_table(spark, data_dir, spec).select(*columns).dropna())
        )

    agents = read_distinct_keys(FIELD_AGENT, AGENT_KEY)
    items = read_distinct_keys(EQUIPMENT, ITEM_KEY)
    favourites = defaultdict(set)
    recommendations = defaultdict(list)
    for pair in read_distinct_keys(AGENT_EQUIPMENT, AGENT_ITEM_KEY):
        favourites[pair[:2]].add(pair[2:])
    for row in learning.recommend_equipment(spark, data_dir).orderBy("rank").collect():
        recommendations[row[:2]].append(row)

    assert set(recommendations) <= agents
    for agent in agents:
        candidates, rows = items - favourites[agent], recommendations[agent]
        assert [row.rank for row in rows] == list(range(1, 1 + min(5, len(candidates))))
        assert len({(row.item_name, row.item_no) for row in rows} & candidates) == len(
            rows
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_top_k_recommendations_match_full_catalogue_ranking(spark, tmp_path):
    rng = random.Random(4)
    specialties = ["maps", "radio", None]
    agents = [
        {"agent_letter": "A", "agent_no": n, "specialty": rng.choice(specialties)}
        for n in range(12)
    ]
    items = [{"item_name": "kit", "item_no": n} for n in range(40)]
    favourites = [
        agent | item
        for agent in agents
        for item in rng.sample(items[:36], 3 * agent["agent_no"])
    ]
    data_dir = write_tables(
        tmp_path,
        field_agent=with_row_ids(agents),
        equipment=with_row_ids(items),
        agent_equipment=with_row_ids(favourites),
    )
    full_ranking = learning.recommend_equipment(
        spark, data_dir, per_agent=len(items)
    ).collect()
    assert len(full_ranking) == len(agents) * len(items) - len(favourites)
    assert set(learning.recommend_equipment(spark, data_dir).collect()) == {
        row for row in full_ranking if row.rank <= 5
    }


def test_recommendation_recall_beats_popularity_baseline(spark, sample_dir):
    agents_df, equipment_df, favourites_df, completed_df = (
        read_table(spark, sample_dir, spec)
        for spec in (FIELD_AGENT, EQUIPMENT, AGENT_EQUIPMENT, OPERATION_COMPLETED)
    )
    holdout_filter = f"pmod(hash({', '.join(AGENT_ITEM_KEY)}), 5) = 0"
    held_out = set(
        to_multiset(favourites_df.filter(holdout_filter).dropna(), *AGENT_ITEM_KEY)
    )
    train_df = favourites_df.filter(f"NOT {holdout_filter}")

    hits = held_out & set(
        to_multiset(
            suggest_items(agents_df, equipment_df, train_df, completed_df),
            *AGENT_ITEM_KEY,
        )
    )
    popular_items = dict(
        Counter(
            pair[2:] for pair in to_multiset(train_df.dropna(), *AGENT_ITEM_KEY)
        ).most_common(5)
    )
    assert len(hits) >= 0.4 * len(held_out)
    assert len(hits) >= 5 * sum(pair[2:] in popular_items for pair in held_out)


def completed_rows(operations):
    """Build one row per agent, treating each (year, days, success, agent numbers, item number) tuple as a distinct operation."""
    return with_row_ids(
        {
            "code_name": "Q42",
            "operation_type": "watch",
            "start_date": date(year, 1, 1),
            "end_date": date(year, 1, 1 + days),
            "incident_name": f"case {index}",
            "success": success,
            "agent_letter": "A",
            "agent_no": agent_no,
            "item_name": "kit",
            "item_no": item_no,
        }
        for index, (year, days, success, agent_numbers, item_no) in enumerate(
            operations
        )
        for agent_no in agent_numbers
    )


def test_rarest_of_many_competence_levels_affects_success_score(spark, tmp_path):
    agents = [
        {"agent_letter": "A", "agent_no": n, "competence": f"level {(n + 1) // 2}"}
        for n in range(41)
    ]
    train = [
        (2020, 5, 0 if agent_no == 0 else i % 2, [agent_no], 1)
        for agent_no in range(41)
        for i in range(20)
    ]
    rows = completed_rows([(2024, 5, 1, [0], 1), (2024, 5, 1, [1], 1), *train])
    data_dir = write_tables(
        tmp_path, field_agent=with_row_ids(agents), operation_completed=rows
    )
    scores = collect_as_map(
        learning.predict_operation_success(spark, data_dir),
        "incident_name",
        "p_success",
    )
    assert scores["case 0"] < scores["case 1"] - 0.2


def test_duration_prediction_distinguishes_large_crew_sizes(spark, tmp_path):
    crews = [(10, range(8)), (20, range(20))]
    rows = completed_rows(
        (year, days, 1, crew, 1)
        for year in (2024, *[2020] * 60)
        for days, crew in crews
    )
    predictions_df = learning.predict_operation_duration(
        spark, write_tables(tmp_path, operation_completed=rows)
    )
    days = collect_as_map(predictions_df, "incident_name", "predicted_days")
    assert days["case 0"] < 13 and days["case 1"] > 17


def test_recommendations_rank_by_usage_and_ignore_failed_operations(spark, tmp_path):
    rows = completed_rows(
        [(2020, 5, 1, [1], 1)] * 5
        + [(2020, 5, 1, [1], 2)] * 18
        + [(2020, 5, 1, [1, 2], 3)] * 30
    )
    data_dir = write_tables(
        tmp_path,
        field_agent=with_row_ids([{"agent_letter": "A", "agent_no": 1}]),
        equipment=with_row_ids({"item_name": "kit", "item_no": n} for n in (1, 2, 3)),
        operation_completed=[
            row | {"success": int(row["agent_no"] == 1)} for row in rows
        ],
    )
    scores = collect_as_map(
        learning.recommend_equipment(spark, data_dir), "item_no", "score"
    )
    assert scores[2] > scores[1] > scores[3] == 0
