"""Expose each library result as a function of a SparkSession and a source table directory.

These queries are intended for notebooks and checks. Queries that run a job write its output to a
scratch directory; to persist it, call the job in ``riskloom.plans`` with an output directory. Wide
results have their columns packed into ``numeric_values`` and ``text_values``, in schema order.
"""
