"""feederlens: congestion analytics for metered electricity loads on Spark.

The library turns raw interval readings into a regular hourly grid, labels
congested hours, splits and scales the data, cuts sliding windows, builds a
correlation graph between meters, trains and scores boosted-tree and graph
convolutional classifiers, and evaluates stored predictions. Every step takes
and returns Spark DataFrames, so the work runs on the cluster.
"""

__version__ = "0.1.0"
