"""Reference SQL for the batch jobs, written for DuckDB over the stored tables.

Each statement states what a job returns in plain SQL over the tables
``trade_log``, ``position_log``, ``wire_log`` and ``schema_registry``
registered as views.  The test suite runs them and compares the rows with
the Spark jobs.  They favour clarity over speed (the as-of statement is a
quadratic join per key), so they are meant for small inputs.
"""

VALID_TRADES = """
SELECT DISTINCT seq, key, ts, symbol, price, buySell, quantity FROM trade_log
WHERE symbol IS NOT NULL AND price IS NOT NULL AND buySell IS NOT NULL AND quantity IS NOT NULL
"""

VALID_POSITIONS = """
SELECT DISTINCT seq, key, ts, tombstone, symbol, lastTradePrice, position, lastTradeTime FROM position_log
WHERE key IS NOT NULL AND (tombstone OR (symbol IS NOT NULL AND lastTradePrice IS NOT NULL
                                         AND position IS NOT NULL AND lastTradeTime IS NOT NULL))
"""

COMPACTED_POSITIONS = f"""
SELECT key, seq, tombstone, symbol, lastTradePrice, position, lastTradeTime
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM ({VALID_POSITIONS}))
WHERE rn = 1
"""

CURRENT_POSITIONS = f"""
SELECT key, seq, symbol, lastTradePrice, position, lastTradeTime
FROM ({COMPACTED_POSITIONS}) WHERE NOT tombstone
"""

OPPORTUNITIES_BY_KEY = f"""
SELECT t.key, t.seq, t.symbol, p.lastTradePrice AS positionPrice, t.price AS tradePrice,
       t.buySell, p.position AS positionQuantity
FROM ({VALID_TRADES}) t JOIN ({CURRENT_POSITIONS}) p ON t.key = p.key
"""

OPPORTUNITIES_BY_SYMBOL = f"""
SELECT t.key, t.seq, t.symbol, p.lastTradePrice AS positionPrice, t.price AS tradePrice,
       t.buySell, p.position AS positionQuantity
FROM ({VALID_TRADES}) t JOIN ({CURRENT_POSITIONS}) p ON t.symbol = p.key
"""

VISIBLE_POSITIONS = f"""
SELECT *, max(ts) OVER (PARTITION BY key ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visible_at
FROM ({VALID_POSITIONS})
"""

OPPORTUNITIES_ASOF = f"""
SELECT key, seq, symbol, positionPrice, tradePrice, buySell, positionQuantity
FROM (SELECT t.key, t.seq, t.symbol, p.lastTradePrice AS positionPrice, t.price AS tradePrice,
             t.buySell, p.position AS positionQuantity, p.tombstone,
             row_number() OVER (PARTITION BY t.seq ORDER BY p.seq DESC) AS rn
      FROM ({VALID_TRADES}) t JOIN ({VISIBLE_POSITIONS}) p
        ON t.key = p.key AND p.visible_at <= t.ts)
WHERE rn = 1 AND NOT tombstone
"""

POSITIONS_AS_OF_NOON_MARCH_4 = f"""
SELECT key, seq, symbol, lastTradePrice, position, lastTradeTime
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
      FROM ({VISIBLE_POSITIONS}) WHERE visible_at <= TIMESTAMPTZ '2026-03-04 12:00:00+00')
WHERE rn = 1 AND NOT tombstone
"""

ROUTED_TRADES = f"""
SELECT key, seq, symbol, price, buySell, quantity,
       CASE WHEN buySell = 'B' THEN 'trades.stream.buy' ELSE 'trades.stream.sell' END AS topic
FROM ({VALID_TRADES})
"""

PRICE_TICKS = f"SELECT key, seq, symbol, price FROM ({VALID_TRADES})"

PRICE_CHANGELOG = f"SELECT key, seq, symbol, price FROM ({VALID_TRADES}) WHERE key IS NOT NULL"

LATEST_PRICES = f"""
SELECT key, seq, symbol, price
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
      FROM ({VALID_TRADES}) WHERE key IS NOT NULL)
WHERE rn = 1
"""

TRADE_FIELD_ERRORS = """
SELECT key, seq, errors FROM (
  SELECT DISTINCT key, seq,
         list_concat(CASE WHEN symbol IS NULL THEN ['symbol'] ELSE [] END,
                           CASE WHEN price IS NULL THEN ['price'] ELSE [] END,
                           CASE WHEN buySell IS NULL THEN ['buySell'] ELSE [] END,
                           CASE WHEN quantity IS NULL THEN ['quantity'] ELSE [] END) AS errors
  FROM trade_log)
WHERE len(errors) > 0
"""

POSITION_FIELD_ERRORS = """
SELECT key, seq, errors FROM (
  SELECT DISTINCT key, seq,
         list_concat(CASE WHEN symbol IS NULL THEN ['symbol'] ELSE [] END,
                           CASE WHEN lastTradePrice IS NULL THEN ['lastTradePrice'] ELSE [] END,
                           CASE WHEN position IS NULL THEN ['position'] ELSE [] END,
                           CASE WHEN lastTradeTime IS NULL THEN ['lastTradeTime'] ELSE [] END) AS errors
  FROM position_log WHERE NOT tombstone)
WHERE len(errors) > 0
"""

REPLAYED_OUTPUTS = f"""
SELECT topic, key, seq, symbol, price, buySell, quantity,
       CAST(NULL AS DOUBLE) AS positionPrice, CAST(NULL AS INTEGER) AS positionQuantity
FROM ({ROUTED_TRADES})
UNION ALL
SELECT 'trades.stream.opportunities', key, seq, symbol, tradePrice, buySell, NULL, positionPrice, positionQuantity
FROM ({OPPORTUNITIES_ASOF})
UNION ALL
SELECT 'prices', key, seq, symbol, price, NULL, NULL, NULL, NULL FROM ({PRICE_CHANGELOG})
"""

LANDED_WIRE_LOG = """
SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM wire_log
"""

APP_FINAL_OUTPUTS = f"""
SELECT topic, key, seq, symbol, price, buySell, quantity,
       CAST(NULL AS DOUBLE) AS positionPrice, CAST(NULL AS INTEGER) AS positionQuantity
FROM ({ROUTED_TRADES})
UNION ALL
SELECT 'trades.stream.opportunities', key, seq, symbol, tradePrice, buySell, NULL, positionPrice, positionQuantity
FROM ({OPPORTUNITIES_ASOF})
UNION ALL
SELECT 'prices', key, seq, symbol, price, NULL, NULL, NULL, NULL FROM ({LATEST_PRICES})
"""

READ_TRADES = "SELECT DISTINCT seq, key, ts, symbol, price, buySell, quantity FROM trade_log"

READ_POSITIONS = """
SELECT DISTINCT seq, key, ts, tombstone, symbol, lastTradePrice, position, lastTradeTime FROM position_log
"""

POSITION_HISTORY = f"""
SELECT key, seq, symbol, lastTradePrice, position, lastTradeTime, valid_from, valid_to
FROM (SELECT *, visible_at AS valid_from,
             lead(visible_at) OVER (PARTITION BY key ORDER BY seq) AS valid_to
      FROM ({VISIBLE_POSITIONS}))
WHERE NOT tombstone
"""

# Logs that arrive by half days: a day's positions come with its morning trades.
HALF_DAY_TRADES = f"SELECT *, epoch_us(ts) // 43200000000 AS half FROM ({VALID_TRADES})"
DAILY_POSITIONS = f"SELECT *, epoch_us(ts) // 86400000000 AS day FROM ({VALID_POSITIONS})"

OPPORTUNITIES_BY_HALF_DAY = f"""
SELECT key, seq, symbol, positionPrice, tradePrice, buySell, positionQuantity
FROM (SELECT t.key, t.seq, t.symbol, p.lastTradePrice AS positionPrice, t.price AS tradePrice, t.buySell,
             p.position AS positionQuantity, p.tombstone, row_number() OVER (PARTITION BY t.seq ORDER BY p.seq DESC) AS rn
      FROM ({HALF_DAY_TRADES}) t
      JOIN (SELECT p.*, (SELECT max(q.ts) FROM ({DAILY_POSITIONS}) q
                         WHERE q.key = p.key AND q.seq <= p.seq AND q.day <= p.day) AS visible_at
            FROM ({DAILY_POSITIONS}) p) p
        ON t.key = p.key AND (p.day < t.half // 2 OR p.day = t.half // 2 AND (t.half % 2 = 1 OR p.visible_at <= t.ts)))
WHERE rn = 1 AND NOT tombstone
"""

LIVE_DIFFERENCES = f"""
SELECT key, seq, CASE WHEN l.positionQuantity IS NULL THEN 'missing' WHEN e.positionQuantity IS NULL THEN 'extra' ELSE 'changed' END AS problem,
       l.positionPrice AS livePrice, l.positionQuantity AS liveQuantity,
       e.positionPrice AS expectedPrice, e.positionQuantity AS expectedQuantity
FROM ({OPPORTUNITIES_BY_HALF_DAY}) l FULL JOIN ({OPPORTUNITIES_ASOF}) e USING (key, seq)
WHERE l.positionPrice IS DISTINCT FROM e.positionPrice OR l.positionQuantity IS DISTINCT FROM e.positionQuantity
"""

PRICE_UPDATES_BY_HALF_DAY = f"""
SELECT make_timestamptz(t.half * 43200000000) AS slot, t.key, last.seq, last.symbol, last.price
FROM (SELECT DISTINCT half, key FROM ({HALF_DAY_TRADES}) WHERE key IS NOT NULL) t,
     LATERAL (SELECT seq, symbol, price FROM ({HALF_DAY_TRADES}) u WHERE u.key = t.key AND u.half <= t.half ORDER BY seq DESC LIMIT 1) last
"""

LATE_START = "TIMESTAMPTZ '2026-03-04 12:00:00+00'"
TRADES_AFTER_START = f"""
SELECT DISTINCT seq, key, ts, symbol, price, buySell, quantity FROM trade_log
WHERE seq >= (SELECT min(seq) FROM trade_log WHERE ts >= {LATE_START})
"""

NEW_TRADES = f"SELECT * FROM ({VALID_TRADES}) WHERE seq >= (SELECT min(seq) FROM trade_log WHERE ts >= {LATE_START})"
SPLIT_POSITIONS = f"""
SELECT *, coalesce(seq >= (SELECT min(seq) FROM position_log WHERE ts >= {LATE_START}), false) AS appended FROM ({VALID_POSITIONS})
"""

OUTPUTS_AFTER_START = f"""
SELECT CASE WHEN buySell = 'B' THEN 'trades.stream.buy' ELSE 'trades.stream.sell' END AS topic, key, seq, symbol, price, buySell, quantity,
       CAST(NULL AS DOUBLE) AS positionPrice, CAST(NULL AS INTEGER) AS positionQuantity
FROM ({NEW_TRADES})
UNION ALL
SELECT 'trades.stream.opportunities', key, seq, symbol, price, buySell, NULL, lastTradePrice, position
FROM (SELECT t.*, p.lastTradePrice, p.position, p.tombstone, row_number() OVER (PARTITION BY t.seq ORDER BY p.seq DESC) AS rn
      FROM ({NEW_TRADES}) t
      JOIN (SELECT *, max(ts) OVER (PARTITION BY key, appended ORDER BY seq) AS visible_at FROM ({SPLIT_POSITIONS})) p
        ON t.key = p.key AND (NOT p.appended OR p.visible_at <= t.ts))
WHERE rn = 1 AND NOT tombstone
UNION ALL
SELECT 'prices', key, seq, symbol, price, NULL, NULL, NULL, NULL
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM ({NEW_TRADES}) WHERE key IS NOT NULL)
WHERE rn = 1
"""

UNMATCHED_TRADES = f"""
SELECT t.key, t.seq, t.symbol,
       CASE WHEN t.key IS NULL THEN 'no_key'
            WHEN t.key NOT IN (SELECT key FROM ({VALID_POSITIONS})) THEN 'no_position'
            WHEN NOT EXISTS (SELECT 1 FROM ({VISIBLE_POSITIONS}) p WHERE p.key = t.key AND p.visible_at <= t.ts) THEN 'not_yet'
            ELSE 'deleted' END AS reason,
       coalesce((SELECT NOT arg_max(p.tombstone, p.seq) FROM ({VISIBLE_POSITIONS}) p WHERE p.key = t.symbol AND p.visible_at <= t.ts), false) AS bySymbol
FROM ({VALID_TRADES}) t
WHERE t.seq NOT IN (SELECT seq FROM ({OPPORTUNITIES_ASOF}))
"""

VISIBLE_TRADES = f"""
SELECT *, max(ts) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visible_at
FROM ({VALID_TRADES}) WHERE key IS NOT NULL
"""

TRADING_DATES = f"SELECT DISTINCT CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS day FROM ({VALID_TRADES})"

DAILY_BOOK = f"""
SELECT DATE '1970-01-01' + p.day AS date, p.key, p.position, p.lastTradePrice, t.price, p.position * t.price AS value
FROM (SELECT d.day, p.*, row_number() OVER (PARTITION BY d.day, p.key ORDER BY p.seq DESC) AS rn
      FROM ({TRADING_DATES}) d JOIN ({VISIBLE_POSITIONS}) p ON epoch_us(p.visible_at) < (d.day + 1) * 86400000000) p
LEFT JOIN (SELECT d.day, t.*, row_number() OVER (PARTITION BY d.day, t.key ORDER BY t.seq DESC) AS rn
           FROM ({TRADING_DATES}) d JOIN ({VISIBLE_TRADES}) t ON epoch_us(t.visible_at) < (d.day + 1) * 86400000000) t
  ON t.day = p.day AND t.key = p.key AND t.rn = 1
WHERE p.rn = 1 AND NOT p.tombstone
"""
