"""Instalment-credit risk analytics on Spark.

The package predicts which pay-as-you-go customers will be 30 or more days past due (PAR30) next
month. See :mod:`duewatch.plans` for the end-to-end jobs and :mod:`duewatch.operators` for the
DataFrame transformations they are built from.
"""

__version__ = "0.1.0"
