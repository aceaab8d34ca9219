"""The data lake's batch jobs and reports, grouped by domain.

In each domain, ``queries`` contains the entry points that take a SparkSession and a directory of
input tables. The other modules contain the DataFrame-to-DataFrame transformations.
"""
