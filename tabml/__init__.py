"""tabml: tabular machine-learning data work as Spark DataFrame jobs.

Ingest and clean tables, engineer and encode features, make reproducible
splits, check data quality, measure bias, retrieve point-in-time features,
train and score with MLlib, evaluate models and monitor endpoint traffic in
batch or with Structured Streaming.  Every operator is a DataFrame
transformation; nothing passes whole tables through the Spark driver.
"""

__version__ = "0.1.0"
