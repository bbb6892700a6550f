"""Shopper-behaviour analytics on Spark.

Loads click, favourite, cart and purchase logs; reports traffic, conversion and repeat
purchases; builds user, item, category and cross features into a labelled training matrix;
and trains and evaluates purchase classifiers with MLlib. Every operator is a function from
DataFrames to DataFrames; the job functions in ``basketflow.plans`` and
``basketflow.streaming`` wire them to stored tables.
"""

__all__ = ["schema"]
