"""tripflow: urban trip analytics on Spark.

Cleans taxi, bike-share and ride-hail trip records whose layouts change from
year to year, joins them to hourly weather, reports demand by time, weather,
place and route, finds pickup zones with k-means and forecasts hourly pickups
per zone with a random forest.  Every step is a ``DataFrame -> DataFrame``
function or a thin ``pyspark.ml`` pipeline, so Catalyst plans the whole job.

Sub-packages:

``functions``  column expressions (parsing, weather classes, geography)
``sources``    table readers, yearly layouts and sinks
``operators``  table-level transformations (cleaning, weather, joins,
               reports, zones, demand, services, sketches)
``plans``      end-to-end jobs that read a folder of tables
``streaming``  Structured Streaming versions of the ingest and report jobs
"""

__version__ = "0.1.0"
