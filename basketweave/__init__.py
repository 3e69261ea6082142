"""Review analytics, market-basket mining and graph community detection on Spark DataFrames."""

__version__ = "0.1.0"
