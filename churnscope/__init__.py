"""Subscriber retention analytics on Spark.

Loads and validates customer, usage, billing and change-feed tables, cleans
customers, measures churn, scores churn risk, follows cohorts and usage
trends, and publishes snapshots, extracts and call lists, all as DataFrame
transformations planned by Catalyst.
"""
