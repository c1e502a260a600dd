"""pricefold: a Spark-native lakehouse for daily market price feeds.

Raw price files land in a raw layer, are typed into a silver table, modelled
into a star schema (with a type 2 product dimension) and joined to geocoded
market places and daily weather to publish a price feature table.  Every job
is a Spark DataFrame plan; see the README for the module map.
"""

__version__ = "0.1.0"
