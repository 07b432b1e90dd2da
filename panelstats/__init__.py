"""Rate analytics and regression on mortality panels, built on Spark DataFrames and MLlib.

A panel holds counts of deaths (``cases``) and the population at risk by country, area, year,
sex and age band. The library cleans raw deliveries into a current panel (one row per cell,
latest release winning), computes pooled rates, rankings, histograms, box statistics and trends,
draws reproducible stratified holdouts, and fits and compares least-squares, random-forest and
penalised additive-effects models.

Subpackages:

* ``sources``   -- reading the panel tables, parsing delivered CSV lines, writing results.
* ``functions`` -- column expressions (name normalisation, rates, Student t quantile).
* ``operators`` -- DataFrame-to-DataFrame building blocks, parameterised by column names.
* ``plans``     -- the end-to-end jobs, each taking ``(spark, tables_dir)``.
* ``streaming`` -- incremental versions of the cleaning and ingest jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
