"""Model tests: holdout accuracy, recovery of simulated effects, and temporal data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from leadspring.functions.times import DAY, HOUR, MINUTE, WEEK
from leadspring.plans.models.abuse import free_credit_abuse_detection
from leadspring.plans.models.forecast import workspace_credit_forecast
from leadspring.plans.models.messaging import (
    next_capability_recommendation,
    usage_segments,
)
from leadspring.plans.models.upgrades import outreach_uplift, upgrade_propensity
from leadspring.rules import DEFAULT_RULES
from leadspring.sources.warehouse import Warehouse, read_table
from tests.compare import (
    assert_same_rows,
    column,
    run_duckdb_query,
    to_records,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.tables import NOW, account, action, change, workspace, write_tables

SCORED_AT = datetime(2026, 4, 27, tzinfo=UTC)
RECOMMENDED_AT = datetime(2026, 5, 4, tzinfo=UTC)


def warehouse_as_of(spark, source: str, cutoff: datetime) -> Warehouse:
    time_cols = {"credit_usage": "created_at", "workspace_changes": "changed_at"}
    filtered_dfs = (
        read_table(spark, source, name).filter(F.col(time_col) < cutoff)
        for name, time_col in time_cols.items()
    )
    return Warehouse(source, dict(zip(time_cols, filtered_dfs, strict=True)))


def numbers(rows, column_name: str) -> np.ndarray:
    return np.array(column(rows, column_name))


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_propensity_covers_free_workspaces_without_data_leakage(spark, awkward):
    scored_df = upgrade_propensity(spark, awkward)
    assert_same_rows(
        scored_df.drop("score"), run_reference_sql(awkward, "upgrade_outcomes")
    )
    as_of_df = upgrade_propensity(spark, warehouse_as_of(spark, awkward, SCORED_AT))
    scores = [
        dict(to_sorted_tuples(df.select("workspace_id", "score")))
        for df in (scored_df, as_of_df)
    ]
    assert scores[0] == pytest.approx(scores[1])
    assert scores[0] and all(0 < score < 1 for score in scores[0].values())


def test_propensity_auc_and_calibration_on_holdout(spark, sources):
    rows = upgrade_propensity(spark, sources["large"]).toArrow()
    score, credits, upgraded = (
        numbers(rows, n) for n in ("score", "prior_credits", "upgraded")
    )
    assert (
        area_under_curve(score, upgraded) >= area_under_curve(credits, upgraded) - 0.03
    )
    assert score.mean() == pytest.approx(upgraded.mean(), abs=0.05)


def test_forecast_covers_active_workspaces_without_data_leakage(spark, awkward):
    forecast_df = workspace_credit_forecast(spark, awkward)
    assert_same_rows(
        forecast_df.drop("forecast_credits"),
        run_reference_sql(awkward, "forecast_outcomes"),
    )
    as_of_df = workspace_credit_forecast(
        spark, warehouse_as_of(spark, awkward, NOW - WEEK)
    )
    forecasts = [
        dict(to_sorted_tuples(df.select("workspace_id", "forecast_credits")))
        for df in (forecast_df, as_of_df)
    ]
    assert forecasts[0] == pytest.approx(forecasts[1])
    assert all(0 <= forecast < np.inf for forecast in forecasts[0].values())


@pytest.mark.parametrize("warehouse", ["realistic", "large"])
def test_forecast_beats_naive_last_week_baseline(spark, sources, warehouse):
    rows = workspace_credit_forecast(spark, sources[warehouse]).toArrow()
    baseline, actual, forecast = (
        np.log1p(numbers(rows, n).clip(0)) for n in rows.column_names[1:]
    )
    assert np.linalg.norm(forecast - actual) <= 0.95 * np.linalg.norm(baseline - actual)


def best_kmeans_inertia(features: np.ndarray) -> float:
    """Return the lowest within-cluster sum of squares across random restarts of k-means."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(20):
        centroids = rng.choice(features, 5, replace=False)
        for _ in range(30):
            squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [features[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(squared_distances.min(axis=1).sum())
    return min(inertias)


def capability_counts(actions: pa.Table) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for row in to_records(actions.drop_columns("created_at")):
        counts[row["account_id"]][row["capability"]] += 1
    return counts


def split_train_test_counts(
    source: str,
) -> tuple[dict[str, Counter], dict[str, Counter]]:
    actions = run_reference_sql(source, "named_actions")
    is_train = pc.field("created_at") < RECOMMENDED_AT
    return capability_counts(actions.filter(is_train)), capability_counts(
        actions.filter(~is_train)
    )


@pytest.mark.parametrize("warehouse", ["awkward", "large"])
def test_segments_converge_with_low_inertia(spark, sources, warehouse):
    counts = capability_counts(run_reference_sql(sources[warehouse], "named_actions"))
    rows = usage_segments(spark, sources[warehouse]).toArrow().sort_by("account_id")
    active_accounts = sorted(
        (id_, usage.total()) for id_, usage in counts.items() if usage.total() >= 10
    )
    assert to_sorted_tuples(rows.select(["account_id", "actions"])) == active_accounts

    capabilities = DEFAULT_RULES.capability_names
    segments = numbers(rows, "segment")
    features = np.array(
        [
            [counts[id_][name] / total for name in capabilities]
            for id_, total in active_accounts
        ]
    )
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(features)), segments]
    assert numbers(rows, "distance") == pytest.approx(assigned_distances, abs=1e-6)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 1.1 * best_kmeans_inertia(features)


def test_recommends_unused_capabilities_without_data_leakage(spark, awkward):
    train_counts, test_counts = split_train_test_counts(awkward)
    result_df = next_capability_recommendation(spark, awkward)
    recommendations = defaultdict(list)
    for account_id, rank, capability, adopted in to_sorted_tuples(result_df):
        assert capability not in (
            *train_counts[account_id],
            *recommendations[account_id],
        )
        recommendations[account_id].append(capability)
        assert (rank, adopted) == (
            len(recommendations[account_id]),
            capability in test_counts[account_id],
        )
    assert all(
        usage and len(recommendations[id_]) == min(3, 9 - len(usage))
        for id_, usage in train_counts.items()
    )
    as_of_df = next_capability_recommendation(
        spark, warehouse_as_of(spark, awkward, RECOMMENDED_AT)
    )
    assert_same_rows(result_df.drop("adopted"), as_of_df.drop("adopted"))


def test_top_recommendation_beats_popularity_baseline(spark, sources):
    train_counts, test_counts = split_train_test_counts(sources["large"])
    user_counts = Counter(name for usage in train_counts.values() for name in usage)
    by_popularity = sorted(user_counts, key=user_counts.get, reverse=True)
    baseline_hits = sum(
        next((name for name in by_popularity if name not in usage), None)
        in test_counts[account_id]
        for account_id, usage in train_counts.items()
    )
    recommendations_df = next_capability_recommendation(spark, sources["large"])
    assert (
        recommendations_df.filter("choice_no = 1 AND adopted").count() > baseline_hits
    )


@pytest.mark.parametrize("effect", [0.0, 0.2])
def test_uplift_recovers_simulated_effect_despite_selection_bias(
    spark, tmp_path, effect
):
    rng, tables = random.Random(5), defaultdict(list)
    for i in range(3000):
        id_, is_high_usage = f"w{i}", i % 2
        start = NOW - 2 * WEEK
        is_contacted = rng.random() < (0.7 if is_high_usage else 0.2)
        tables["workspaces"].append(workspace(id_))
        tables["workspace_changes"].append(change(id_, "basic", NOW - 20 * WEEK))
        tables["credit_usage"] += [
            action(
                id_,
                "a",
                100 if is_high_usage else 5,
                created_at=NOW - DAY - weeks * WEEK,
            )
            for weeks in range(7)
        ]
        if is_contacted:
            tables["sent_leads"].append({"workspace_id": id_, "sent_at": start})
        if rng.random() < 0.03 + 0.2 * is_high_usage + effect * is_contacted:
            upgraded_at = start + rng.random() * 2 * WEEK
            tables["workspace_changes"].append(change(id_, "team", upgraded_at))
    rows = outreach_uplift(
        spark, write_tables(tmp_path, **tables), training_weeks=2
    ).toArrow()
    assert numbers(rows, "uplift").mean() == pytest.approx(effect, abs=0.04)


@pytest.mark.parametrize("basis", ["trial", "history"])
@pytest.mark.parametrize("responsive", [0, 1])
def test_uplift_ranks_responsive_group_highest(spark, tmp_path, basis, responsive):
    rng = random.Random(8)
    tables = defaultdict(list)
    start = NOW - 2 * WEEK
    for i in range(3000):
        id_, group, is_contacted = f"w{i}", i % 2, rng.random() < 0.5
        tables["workspaces"].append(workspace(id_))
        tables["workspace_changes"].append(change(id_, "basic", NOW - 20 * WEEK))
        timestamps = (NOW - DAY - weeks * WEEK for weeks in range(7))
        tables["credit_usage"] += [
            action(id_, "a", 5 + 95 * group, created_at=ts) for ts in timestamps
        ]
        if basis == "trial":
            assignment = {"assignment_id": i, "workspace_id": id_, "assigned_at": start}
            tables["holdout_arms"].append(
                assignment | {"arm": "send" if is_contacted else "control"}
            )
        elif is_contacted:
            tables["sent_leads"].append({"workspace_id": id_, "sent_at": start})
        if rng.random() < 0.1 + 0.3 * is_contacted * (group == responsive):
            upgraded_at = start + rng.random() * 2 * WEEK
            tables["workspace_changes"].append(change(id_, "team", upgraded_at))
    rows = outreach_uplift(
        spark, write_tables(tmp_path, **tables), training_weeks=2
    ).toArrow()
    assert set(column(rows, "basis")) == {basis}
    is_responsive = np.array(
        [int(id_[1:]) % 2 == responsive for id_ in column(rows, "workspace_id")]
    )
    assert numbers(rows, "uplift")[is_responsive] == pytest.approx(0.3, abs=0.07)
    assert numbers(rows, "uplift")[~is_responsive] == pytest.approx(0.0, abs=0.07)


def test_abuse_score_separates_bots_and_account_farms_from_legitimate_users(
    spark, tmp_path
):
    rng = random.Random(6)
    burst_starts = [NOW - days * DAY + rng.randrange(8) * HOUR for days in range(1, 15)]
    timestamps = {
        "timer": [NOW - step * 10 * MINUTE for step in range(500)],
        "heavy": [
            start + rng.randrange(35) * MINUTE
            for start in burst_starts
            for _ in range(40)
        ],
    }
    farm_ids, casual_ids, alias_ids, office_ids, free_workspace_ids = (
        [f"{prefix}{i}" for i in range(12)]
        for prefix in ("farm", "casual", "alias", "desk", "w")
    )
    usage = [
        action("w0", id_, 5, created_at=ts)
        for id_ in timestamps
        for ts in timestamps[id_]
    ]
    usage += [action("w0", id_, 5) for id_ in (*casual_ids, None)] * 2
    usage += [
        action(workspace_id, id_, 70)
        for workspace_id, id_ in zip(free_workspace_ids, farm_ids)
    ]
    usage += [
        action(workspace_id, id_, 3)
        for workspace_id, id_ in zip(free_workspace_ids, alias_ids)
    ]
    usage += [action("w1", id_, 70) for id_ in office_ids]
    usage += [
        action(id_, "hopper", None, created_at=None) for id_ in free_workspace_ids
    ]
    accounts = [
        account(
            id_, email=f"Box{i // 2}+{id_}@firm.example", phone=f"555-01{(i + 1) // 2}"
        )
        for i, id_ in enumerate(farm_ids)
    ]
    accounts += [account(id_, phone="000-000-0000") for id_ in casual_ids]
    accounts += [
        account(id_, email=f"tinkerer+{id_}@firm.example") for id_ in alias_ids
    ]
    accounts += [account(id_, phone="555-0199") for id_ in office_ids]
    source = write_tables(
        tmp_path,
        credit_usage=[*usage, action("paid", "customer", 5)],
        workspaces=[
            *map(workspace, free_workspace_ids),
            workspace("paid", plan_name="team"),
        ],
        accounts=accounts,
    )
    scores = {
        row["account_id"]: row
        for row in to_records(free_credit_abuse_detection(spark, source))
    }
    assert scores.keys() == {
        *timestamps,
        *farm_ids,
        *casual_ids,
        *alias_ids,
        *office_ids,
        "hopper",
    }
    assert {id_ for id_, row in scores.items() if row["is_suspect"]} == {
        "timer",
        "hopper",
        *farm_ids,
    }
    assert "clockwork" in scores["timer"]["reasons"]
    assert scores["farm0"]["reasons"] == "shared_contact"
    assert [scores[id_]["abuse_score"] for id_ in ("casual0", "alias0", "desk0")] == [
        0,
        0,
        0,
    ]


def test_abuse_score_predicts_verdicts_for_accounts_reviewed_after_run(spark, sources):
    verdicts = run_duckdb_query(
        sources["large"],
        f"""SELECT account_id, last(verdict ORDER BY reviewed_at, review_id) != 'cleared'
            FROM abuse_reviews WHERE verdict IN ('bot', 'farm', 'cleared')
            GROUP BY ALL HAVING min(reviewed_at) >= '{NOW}'""",
    )
    verdicts, scores_df = dict(to_sorted_tuples(verdicts)), free_credit_abuse_detection(
        spark, sources["large"]
    )
    rows = pa.Table.from_pylist(
        [row for row in to_records(scores_df) if row["account_id"] in verdicts]
    )
    is_abusive = np.array([verdicts[id_] for id_ in column(rows, "account_id")])
    is_suspect = numbers(rows, "is_suspect")
    assert area_under_curve(numbers(rows, "abuse_score"), is_abusive) > 0.85
    assert is_abusive[is_suspect].mean() > 0.8 and is_suspect[is_abusive].mean() > 0.5
