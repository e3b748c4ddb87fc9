"""Report tables for a run's four dashboards."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from starblend.analytics import list_quality, overview, sentiment
from starblend.operators.layout import create_small_df
from starblend.plans.run import Run
from starblend.session import run_in_parallel
from starblend.sources.tables import StoredTable


def report_tables(run: Run) -> Mapping[str, Mapping[str, Callable[[], DataFrame]]]:
    """Return functions that build the run's report tables, keyed by dashboard and table name."""
    reviews = run.reviews
    titles = run.titles
    scored = run.scored
    recs = run.recommendations
    users = run.active_users
    summary = run.summary
    return {
        "dataset": {
            "rating_distribution": lambda: overview.rating_distribution(scored),
            "text_length_histogram": lambda: overview.text_length_histogram(reviews),
            "top_reviewers": lambda: overview.get_top_users(scored),
            "top_reviewed_products": lambda: overview.get_top_products(scored, titles),
        },
        "sentiment": {
            "sentiment_label_stats": lambda: overview.compute_label_stats(scored),
            "sentiment_score_histogram": lambda: sentiment.compute_score_histogram(
                scored
            ),
            "rating_sentiment_trend": lambda: sentiment.compute_rating_trend(scored),
            "rating_score_grid": lambda: sentiment.compute_rating_score_grid(scored),
        },
        "recommendations": {
            "predicted_rating_histogram": lambda: list_quality.compute_rating_histogram(
                recs
            ),
            "recommendations_per_user": lambda: list_quality.summarize_by_user(
                recs, users
            ),
            "recommendation_quality_bands": lambda: list_quality.summarize_quality_bands(
                recs
            ),
        },
        "summary": {"run_summary": lambda: summary},
    }


def write_reports(run: Run, output_dir: str) -> DataFrame:
    """Overwrite all report tables in ``output_dir`` and list them with their stored row counts."""
    builders = report_tables(run)

    def write_table(entry: tuple[str, str]) -> tuple[str, str, int]:
        name, dashboard = entry
        written = StoredTable(run.spark, f"{output_dir}/{name}").replace(
            builders[dashboard][name]()
        )
        return name, dashboard, written.count()

    entries = [
        (name, dashboard) for dashboard, names in builders.items() for name in names
    ]
    results = run_in_parallel(run.spark, write_table, entries)
    return create_small_df(
        run.spark, results, "table_name string, dashboard string, row_count bigint"
    )
