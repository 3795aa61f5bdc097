"""Query plans minimize scans of the largest tables and filter irrelevant rows before shuffling."""

import pytest

from cartcast.operators.serving import stored_recommendation_lists
from cartcast.plans import monitoring, serving, serving_sql
from cartcast.sources.tables import Tables
from tests.support import assert_matches_sql


@pytest.fixture
def scans(capsys):
    """Return a helper that extracts each matching scan's plan, up to the nearest shuffle above."""

    def find_scans(df, column: str) -> list[str]:
        df.explain()
        lines = capsys.readouterr().out.splitlines()
        scan_indices = [
            i for i, line in enumerate(lines) if "FileScan" in line and column in line
        ]
        return [
            "\n".join(lines[: i + 1]).rpartition("- Exchange")[2] for i in scan_indices
        ]

    return find_scans


def test_filtering_reads_candidates_and_cold_start_flags_in_one_scan(
    spark, odd_dir, scans
):
    assert (
        len(scans(serving.filtered_recommendations(spark, odd_dir), "is_cold_start#"))
        == 1
    )


def test_only_top_n_ranking_sorts_full_serving_table(spark, odd_dir, scans):
    scan_plans = scans(
        stored_recommendation_lists(Tables(spark, odd_dir).serving_predictions),
        "user_id#",
    )
    (full_sort_plan,) = [
        plan for plan in scan_plans if "Sort" in plan and "LeftSemi" not in plan
    ]
    assert "WindowGroupLimit" in full_sort_plan


def test_backtest_filters_to_buyers_and_valid_snapshot_names_before_shuffle(
    spark, odd_dir, scans
):
    (plan,) = scans(
        monitoring.recommendation_hit_rate(spark, odd_dir), "recommendation_score#"
    )
    assert "LeftSemi" in plan and "RLIKE(snapshot_file" in plan


def test_filtering_with_catalog_too_large_to_broadcast(
    spark, odd_dir, monkeypatch, either_plan
):
    monkeypatch.setattr("cartcast.operators.catalog._BROADCAST_BYTES", 0)
    result = serving.filtered_recommendations(spark, odd_dir)
    assert_matches_sql(result, serving_sql.FILTERED_RECOMMENDATIONS, odd_dir)
