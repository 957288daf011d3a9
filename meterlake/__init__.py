"""meterlake: utility-meter analytics on Apache Spark.

The library cleans daily electricity, water and heat readings, scores meter
health, logs data-quality events, validates the star schema the tables live in
and answers consumption, KPI and anomaly questions by date, region, customer
segment and meter type.  Every operator is a function from DataFrames to a
DataFrame; only the functions in ``meterlake.sources`` and ``meterlake.plans``
write anything.
"""

__version__ = "0.1.0"
