"""Record schemas, log envelopes and the default names of the app's topics.

The four records are flat and every field is required.  A log row carries an
envelope in front of the record: the record key, the log offset ``seq`` that
orders the log, the producer time ``ts`` and, where a value can be null, a
``tombstone`` flag that marks a delete.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Record payloads, fields in wire order.
TRADE = StructType([
    StructField("symbol", StringType()),
    StructField("price", DoubleType()),
    StructField("buySell", StringType()),
    StructField("quantity", IntegerType()),
])
POSITION = StructType([
    StructField("symbol", StringType()),
    StructField("lastTradePrice", DoubleType()),
    StructField("position", IntegerType()),
    StructField("lastTradeTime", StringType()),
])
OPPORTUNITY = StructType([
    StructField("symbol", StringType()),
    StructField("positionPrice", DoubleType()),
    StructField("tradePrice", DoubleType()),
    StructField("buySell", StringType()),
    StructField("positionQuantity", IntegerType()),
])
PRICE = StructType([
    StructField("symbol", StringType()),
    StructField("price", DoubleType()),
])

# Record name -> payload schema, as the schema registry names them.
RECORDS = {
    "Trade": TRADE,
    "Position": POSITION,
    "TradeOpportunity": OPPORTUNITY,
    "Price": PRICE,
}

TRADE_FIELDS = TRADE.fieldNames()
POSITION_FIELDS = POSITION.fieldNames()

# Stored logs: envelope, then the record.
TRADE_LOG = StructType([
    StructField("seq", LongType()),
    StructField("key", StringType()),
    StructField("ts", TimestampType()),
    *TRADE.fields,
])
POSITION_LOG = StructType([
    StructField("seq", LongType()),
    StructField("key", StringType()),
    StructField("ts", TimestampType()),
    StructField("tombstone", BooleanType()),
    *POSITION.fields,
])
# Raw messages of a message bus, as a Kafka source delivers them.
WIRE_LOG = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])
SCHEMA_REGISTRY = StructType([
    StructField("schema_id", IntegerType()),
    StructField("subject", StringType()),
    StructField("version", IntegerType()),
    StructField("record_name", StringType()),
    StructField("schema", StringType()),
    StructField("fingerprint", BinaryType()),
])

# Default topic names of the app.
TRADES_TOPIC = "trades"
POSITIONS_TOPIC = "positions"
BUY_TOPIC = "trades.stream.buy"
SELL_TOPIC = "trades.stream.sell"
OPPORTUNITIES_TOPIC = "trades.stream.opportunities"
PRICES_TOPIC = "prices"

# Registry ids of the current records, and the record each subject reads as.
TRADE_ID = 101
POSITION_ID = 201
OPPORTUNITY_ID = 301
PRICE_ID = 401
SUBJECT_TARGETS = {
    "trades-value": TRADE,
    "positions-value": POSITION,
    "trades.stream.opportunities-value": OPPORTUNITY,
    "prices-value": PRICE,
}

# Columns of the combined output of the whole app, one row per written record.
APP_OUTPUT = StructType([
    StructField("topic", StringType()),
    StructField("key", StringType()),
    StructField("seq", LongType()),
    StructField("symbol", StringType()),
    StructField("price", DoubleType()),
    StructField("buySell", StringType()),
    StructField("quantity", IntegerType()),
    StructField("positionPrice", DoubleType()),
    StructField("positionQuantity", IntegerType()),
])
