"""Sentiment-aware product recommendations and review analytics on Apache Spark."""

from starblend.plans.run import Run
from starblend.session import build_session
from starblend.settings import FactorSettings, RunSettings, SentimentSettings

__all__ = [
    "FactorSettings",
    "Run",
    "RunSettings",
    "SentimentSettings",
    "build_session",
]
