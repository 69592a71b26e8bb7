"""Year-over-year comparisons of period-to-date retail sales on Spark.

``functions``  column expressions and calendar arithmetic
``sources``    sales files, input tables and the tables maintained by the jobs
``operators``  DataFrame building blocks: single-date and daily comparisons, period closes, joins and ordering
``plans``      batch jobs that read and write stored data
``streaming``  the same results, updated incrementally as files arrive
``audits``     data quality checks for files, rows and snapshots
``reports``    additional year-over-year reports
``models``     estimates, forecasts and fitted models
"""

__version__ = "0.1.0"
