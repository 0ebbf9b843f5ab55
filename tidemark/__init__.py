"""tidemark: keyed trade and position logs as Spark DataFrame jobs.

Trades are routed to buy and sell outputs, change logs are reduced to their
latest row per key, each trade is enriched with the position held under its
key (against a snapshot, a live table, or history as of the trade), latest
prices are published, and Avro-framed message logs are converted to and from
typed tables.  Everything is expressed with the DataFrame API so that Catalyst
plans it and Spark partitions it.
"""

__version__ = "0.1.0"
