"""Indicator integration and entity segmentation on Spark.

The library turns messy regional extracts into one comparable row per entity
(bronze -> silver -> gold layers), derives ratio indicators, and groups
similar entities with z-scores, principal components and k-means.  Every step
is a DataFrame transformation; only model-sized state (feature statistics, a
d x d covariance, k centres) ever reaches the Spark driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
