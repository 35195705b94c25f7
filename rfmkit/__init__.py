"""rfmkit: recency, frequency and monetary (RFM) scoring on Spark.

The package scores accounts 1-5 on three metrics from least-squares bands,
groups the scored accounts into segments, reports on the scores and writes
them back, all as Spark DataFrame jobs.
"""

from rfmkit.operators.scoring import RfmModel, fit_rfm

__all__ = ["RfmModel", "fit_rfm"]
