"""Subscription churn, retention and recurring-revenue analytics on Spark.

The library reads three tables of a subscription business (customers,
revenue_events, support_tickets) and answers the questions a retention team
asks of them: churn rates by segment, recurring-revenue trends, signup
cohorts, support load, data-quality quarantines, and two churn models
(a weighted logistic regression and a random forest) whose scores become
risk bands and outreach lists.

Everything is expressed with Spark DataFrames, Spark SQL functions and
``pyspark.ml`` so that the same code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
