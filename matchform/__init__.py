"""Form features, matchup tables and outcome models for head-to-head games, on Spark."""

__version__ = "0.2.0"
