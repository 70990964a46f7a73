"""salesmart: a Spark-native warehouse for delimited beverage-sales extracts.

Delivered files (tab-separated sales, comma-separated channel lookups) are
recorded in a delivery log, cleaned, date-parsed and landed per file, typed
into a silver layer with stable 64-bit row ids, modelled as a star schema and
reported on, all with DataFrame operations that Catalyst can optimise.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]
