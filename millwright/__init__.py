"""millwright: equipment-data pipelines and reports on Spark.

Raw machine records, sensor readings, maintenance logs and production
counts are loaded into a raw layer, cleaned into a cleaned layer and
summarised into reports. Every step is a DataFrame function built from
Spark's own operators, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
