"""mailsift: spam and ham classification of mail, batch by batch, on Spark.

The library decodes JSON feeds of messages, cleans and hashes their text, trains
Gaussian naive Bayes, passive-aggressive, SGD linear SVM and mini-batch k-means
models one batch at a time, keeps every model version as a Parquet table and
scores new messages with per-batch metrics. Every step is a DataFrame
transformation, so the same code serves tables and Structured Streaming.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
