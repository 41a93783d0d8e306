"""Hourly electricity load forecasting across many regions, built on Apache Spark."""

from loadlens.session import build_session
from loadlens.sources.landing import Landing
from loadlens.storage.lake import Lake

__all__ = ["Lake", "Landing", "build_session"]
