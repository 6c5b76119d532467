"""plumewatch: gas-emission telemetry pipelines on plain Apache Spark.

Raw feeds land in bronze tables behind key gates, readings are typed, gap-filled
and scored into a silver table, joined to asset and site attributes, and rolled
up into daily, monthly and trend reports.  Every step is a DataFrame -> DataFrame
operator so that Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
