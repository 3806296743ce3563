"""Predictive and descriptive models of people and pages, trained with Spark MLlib or DataFrames."""
