"""Recommendation analytics on Spark DataFrames.

The package turns landed user-movie rating data into the tables a
recommendation team needs: typed ingest of CSV exports, data-quality
reports, per-user train/validation/test splits, a popularity baseline,
an alternating-least-squares model, ranking metrics, and a similar-user
search with MinHash and Jaccard similarity checked by rating correlation.

Every operator is a plain function from DataFrames to a DataFrame; the
caller owns the SparkSession.  Only sinks, model fits and small scalar
checks run Spark jobs eagerly.
"""

__version__ = "0.1.0"
