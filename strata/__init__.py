"""strata: layered data-lake jobs for labelled measurements, wide cohorts and image collections.

Every operator takes and returns Spark DataFrames and never creates a session;
the jobs in ``strata.plans`` compose them into raw -> cleansed -> curated -> report
pipelines that run unchanged on a laptop or a large cluster.
"""

__version__ = "0.1.0"
