"""Spark-native analytics for residential listing and sales extracts.

Stages: combine monthly extracts, enrich with monthly mortgage rates, clean with
auditable quality flags, assign school districts by point in polygon, flag IQR
outliers, derive features and summarize the market. Every operator takes and
returns DataFrames and is written with built-in Spark SQL expressions.
"""
