"""tessera: network-speed tile analytics on Spark.

Quarterly speed-test tiles are rolled up across zoom levels and years, joined to
gridded population, assigned to boundary features with a point-in-polygon join,
and summarised per country, region and the whole world, with test-weighted and
population-weighted means. Report jobs rank, compare, classify and bin the
country summary. Every job is a DataFrame plan; incremental refresh runs on
Structured Streaming.

Sub-packages:

- ``functions``: column expressions (quadkeys, numbers, labels, projection).
- ``sources``: typed readers and writers of the tables and files.
- ``operators``: DataFrame-to-DataFrame building blocks (rollups, spatial join,
  weighting, slices, ranks, bins, data quality).
- ``plans``: end-to-end jobs taking ``(spark, tables_dir)``.
- ``streaming``: incremental refresh jobs.
"""

__version__ = "0.1.0"
