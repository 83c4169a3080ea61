"""exomelake: whole-exome cohort analytics on Spark.

Reads, alignments, calls, capture panels, gene models and file catalogs are
DataFrames; operators are DataFrame-in, DataFrame-out functions, and the jobs
in ``exomelake.plans`` combine them over a cohort directory.
"""

__version__ = "0.1.0"
