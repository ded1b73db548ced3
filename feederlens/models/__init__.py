"""Classifiers trained and scored on Spark: boosted trees and a graph convolutional network."""
