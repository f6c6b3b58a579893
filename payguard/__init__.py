"""payguard: payment-fraud analytics on Spark.

Batch and streaming jobs that validate payments and accounts, compute
point-in-time features, score payments with a boosted-tree model, find
fraud rings and report on drift and model quality.
"""

__version__ = "0.1.0"
