"""Distributed cohort analysis of per-sample cell-population counts on Apache Spark.

The package cleans and validates wide export lines, normalises them into subject,
sample and count tables, computes each population's share of its sample, compares
responders with non-responders by a Mann-Whitney U test and boxplot statistics,
summarises the baseline cohort, and merges change feeds in batch or as streams.
Every operator is a function from DataFrames to a DataFrame.
"""

from cytocohort.schema import POPULATIONS, COHORT, ARMS

__all__ = ["POPULATIONS", "COHORT", "ARMS"]
