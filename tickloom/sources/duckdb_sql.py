"""What the jobs of this package return, stated plainly in DuckDB SQL. The tests compare the two.

Input tables are views under their names.
"""

from tickloom import schemas

EVENT_TIME = "coalesce(exchange_timestamp, last_trade_time, received_at)"


def utc_date(moment: str) -> str:
    return f"make_timestamp(epoch_us({moment}))::DATE"


def period_start(moment: str, seconds: int) -> str:
    return f"({moment} - to_microseconds(epoch_us({moment}) % {seconds * 1_000_000}))"


INSTRUMENT_MASTER = """
SELECT dump_date, instrument_token, tradingsymbol AS trading_symbol, name, instrument_type, valid_expiry AS expiry,
    coalesce(lines.expiry, '') <> '' AND valid_expiry IS NULL AS bad_expiry, strike,
    coalesce(lot_size, 1) AS lot_size, coalesce(tick_size, 0.05) AS tick_size,
    count(*) OVER (PARTITION BY dump_date, instrument_token) AS listings, listing_id
FROM (
    SELECT *, CASE WHEN regexp_full_match(expiry, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND expiry >= '0001'
        THEN try_cast(expiry AS DATE) END AS valid_expiry
    FROM instrument_dump
) lines
QUALIFY listing_id = max(listing_id) OVER (PARTITION BY dump_date, instrument_token)
"""

DISTINCT_TICKS = f"""
SELECT DISTINCT ON (tick_id) * REPLACE (coalesce(instrument_token, 0) AS instrument_token), {EVENT_TIME} AS ts
FROM feed_ticks
"""

INSTRUMENT_TICKS = f"""
SELECT * REPLACE (coalesce(last_price, 0) AS last_price, coalesce(volume, 0) AS volume, coalesce(oi, 0) AS oi)
FROM ({DISTINCT_TICKS})
WHERE instrument_token <> 0
"""

IS_LATEST_VERSION = "row_number() OVER (PARTITION BY instrument_token, ts ORDER BY received_at DESC, tick_id DESC) = 1"

LATEST_TICK_VERSIONS = f"SELECT * FROM ({INSTRUMENT_TICKS}) QUALIFY {IS_LATEST_VERSION}"

ARRIVAL_TIME_TICKS = f"SELECT * REPLACE (received_at AS ts) FROM ({INSTRUMENT_TICKS})"


def join_instrument_master(ticks: str) -> str:
    return f"""
    SELECT t.* REPLACE (coalesce(m.trading_symbol, t.trading_symbol, t.instrument_token::VARCHAR) AS trading_symbol),
        m.listing_id IS NOT NULL AS listed, 'NFO' AS exchange,
        m.dump_date, m.name, m.instrument_type, m.strike, m.expiry, m.lot_size
    FROM ({ticks}) t
    LEFT JOIN ({INSTRUMENT_MASTER}) m
        ON m.instrument_token = t.instrument_token AND m.dump_date = {utc_date("t.received_at")}
    """


_BOOK_COLUMNS = ", ".join(
    f"coalesce(depth.{side}[{level}].price, 0) AS {prefix}{level}_price, "
    f"coalesce(depth.{side}[{level}].quantity, 0) AS {prefix}{level}_qty"
    for prefix, side in (("bid", "buy"), ("ask", "sell"))
    for level in range(1, 6)
)

FLAT_NUMERIC_COLUMNS = f"""
coalesce(last_price, 0) AS last_price, coalesce(last_quantity, 0) AS last_quantity,
coalesce(average_price, 0) AS average_price, coalesce(volume, 0) AS volume,
coalesce(buy_quantity, 0) AS buy_quantity, coalesce(sell_quantity, 0) AS sell_quantity,
coalesce(ohlc.open, 0) AS open, coalesce(ohlc.high, 0) AS high, coalesce(ohlc.low, 0) AS low,
coalesce(ohlc.close, 0) AS close, coalesce(change, 0) AS change, coalesce(oi, 0) AS open_interest,
coalesce(oi_day_high, 0) AS oi_day_high, coalesce(oi_day_low, 0) AS oi_day_low, {_BOOK_COLUMNS}
"""

FLAT_TICKS = f"SELECT tick_id, ts, received_at, instrument_token, {FLAT_NUMERIC_COLUMNS} FROM ({DISTINCT_TICKS})"

TICK_VERSIONS = f"""
SELECT instrument_token, ts, tick_id, received_at, last_price, volume, oi,
    first_value(last_price) OVER (same_key ORDER BY received_at, tick_id) AS first_price,
    count(DISTINCT tick_id) OVER same_key AS versions, count(*) OVER same_key AS deliveries
FROM (SELECT * REPLACE (coalesce(instrument_token, 0) AS instrument_token), {EVENT_TIME} AS ts FROM feed_ticks)
WINDOW same_key AS (PARTITION BY instrument_token, ts)
QUALIFY row_number() OVER (same_key ORDER BY received_at DESC, tick_id DESC) = 1
"""

ENRICHED_TICKS = f"""
SELECT tick_id, instrument_token, listed, trading_symbol, exchange, name, instrument_type, strike, expiry, lot_size
FROM ({join_instrument_master(DISTINCT_TICKS)})
"""

HISTORY_BUFFERS = f"""
SELECT instrument_token, ts, row_number() OVER (buffer ORDER BY ts)::INTEGER AS slot,
    (count(*) OVER buffer)::INTEGER AS buffer_size, last_price, volume, oi,
    ts >= max(ts) OVER buffer - INTERVAL 30 SECOND AS within_30s
FROM (
    SELECT * FROM ({LATEST_TICK_VERSIONS}) QUALIFY row_number() OVER (PARTITION BY instrument_token ORDER BY ts DESC) <= 600
)
WINDOW buffer AS (PARTITION BY instrument_token)
"""

_PARSED_MESSAGES = """
SELECT message_id, received_at, count(*) AS deliveries,
    CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END END
        AS elements
FROM feed_messages
GROUP BY message_id, received_at, payload
"""

MESSAGE_ELEMENTS = f"""
WITH elements AS (
    SELECT message_id, received_at, generate_subscripts(elements, 1)::INTEGER AS tick_no, unnest(elements) AS element
    FROM ({_PARSED_MESSAGES})
),
timed AS (
    SELECT *, nullif((element ->> 'exchange_timestamp')::DECIMAL(31, 9), 0) AS at_exchange,
        coalesce(at_exchange, nullif((element ->> 'last_trade_time')::DECIMAL(31, 9), 0)) AS epoch_number
    FROM elements
)
SELECT message_id, tick_no, (element ->> 'instrument_token')::BIGINT AS instrument_token,
    coalesce(make_timestamptz(CASE WHEN epoch_number < 1000000000000 THEN floor(epoch_number * 1000000)::BIGINT
        ELSE (floor(epoch_number)::HUGEINT // 1000)::BIGINT END), received_at) AS ts,
    CASE WHEN at_exchange IS NOT NULL THEN 'exchange_timestamp' WHEN epoch_number IS NOT NULL THEN 'last_trade_time'
        ELSE 'received_at' END AS time_source,
    CASE WHEN epoch_number < 1000000000000 THEN 'seconds' WHEN epoch_number IS NOT NULL THEN 'nanoseconds' END
        AS time_unit,
    received_at, element
FROM timed
"""

MESSAGE_EVENT_TIMES = (
    f"SELECT * EXCLUDE (received_at, element) FROM ({MESSAGE_ELEMENTS})"
)

MESSAGE_VALIDATION = f"""
SELECT message_id, deliveries,
    CASE WHEN elements IS NULL THEN 'unreadable' WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END AS status,
    coalesce(len(elements), 0) AS ticks,
    coalesce(len(list_filter(elements, lambda e: coalesce((e ->> 'instrument_token')::BIGINT, 0) = 0)), 0)
        AS without_token,
    coalesce(len(list_filter(elements, lambda e: coalesce((e ->> 'last_price')::DOUBLE, 0) <= 0)), 0) AS without_price
FROM ({_PARSED_MESSAGES})
"""

STORE_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {schema.names} AS column_names, count(*) AS row_count,
        count(DISTINCT {utc_date("ts")}) AS day_count
    FROM {rows}
    """
    for table, schema, rows in (
        ("ticks", schemas.TICK_SCHEMA, "stored_ticks"),
        ("features", schemas.FEATURE_ROW_SCHEMA, "stored_features"),
        ("signals", schemas.SIGNAL_SCHEMA, "stored_signals"),
        ("instruments", schemas.INSTRUMENT_SCHEMA, "stored_ticks WHERE false"),
        ("paper_trades", schemas.PAPER_TRADE_SCHEMA, "stored_ticks WHERE false"),
    )
)


def _tick_table_sql(ticks: str) -> str:
    return f"""
    SELECT ts, received_at, instrument_token, trading_symbol, exchange, {FLAT_NUMERIC_COLUMNS}
    FROM ({join_instrument_master(ticks)})
    QUALIFY {IS_LATEST_VERSION}
    """


FEED_TICK_TABLE = _tick_table_sql(DISTINCT_TICKS)

MERGED_TICK_TABLE = f"""
WITH incoming AS ({FEED_TICK_TABLE})
SELECT * FROM incoming
UNION ALL BY NAME
SELECT * FROM stored_ticks ANTI JOIN incoming USING (ts, instrument_token)
"""

_MESSAGE_FIELDS = """{
    "trading_symbol": "VARCHAR", "last_price": "DOUBLE", "last_quantity": "BIGINT", "average_price": "DOUBLE",
    "volume": "BIGINT", "buy_quantity": "BIGINT", "sell_quantity": "BIGINT", "change": "DOUBLE",
    "ohlc": {"open": "DOUBLE", "high": "DOUBLE", "low": "DOUBLE", "close": "DOUBLE"},
    "oi": "BIGINT", "oi_day_high": "BIGINT", "oi_day_low": "BIGINT",
    "depth": {"buy": [{"price": "DOUBLE", "quantity": "BIGINT"}], "sell": [{"price": "DOUBLE", "quantity": "BIGINT"}]}
}"""

MESSAGE_TICKS = f"""
SELECT ts, received_at, message_id, tick_no, [message_id, tick_no] AS tick_id,
    coalesce(instrument_token, 0) AS instrument_token, unnest(from_json(element, '{_MESSAGE_FIELDS}'))
FROM ({MESSAGE_ELEMENTS})
"""

MESSAGE_TICK_TABLE = _tick_table_sql(MESSAGE_TICKS)

UNREADABLE_MESSAGES = f"""
SELECT DISTINCT message_id, received_at, payload
FROM feed_messages JOIN ({MESSAGE_VALIDATION}) USING (message_id)
WHERE status = 'unreadable'
"""

_WITHIN_LOOKBACK = "ts > (SELECT max(ts) FROM stored_features) - INTERVAL 4 HOUR"

RECENT_FEATURES = f"SELECT * FROM stored_features WHERE {_WITHIN_LOOKBACK} ORDER BY ts"

RECENT_TICKS_OF_BUSIEST_SYMBOL = f"""
SELECT ts, instrument_token, trading_symbol, last_price, open_interest
FROM stored_ticks
WHERE {_WITHIN_LOOKBACK}
    AND trading_symbol = (SELECT trading_symbol FROM stored_ticks GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
ORDER BY ts
"""

TYPED_MASTER = f"SELECT * EXCLUDE (listing_id) FROM ({INSTRUMENT_MASTER})"

ACTIVE_OPTIONS = f"""
WITH spots AS (
    SELECT {utc_date("quoted_at")} AS dump_date, name, last(last_price ORDER BY quoted_at, quote_id) AS spot
    FROM index_quotes WHERE last_price IS NOT NULL GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY dump_date, name ORDER BY expiry)::INTEGER AS expiry_rank,
    dense_rank() OVER (PARTITION BY dump_date, name, expiry ORDER BY strike) - 1 AS rung
FROM ({INSTRUMENT_MASTER}) LEFT JOIN spots USING (dump_date, name)
WHERE instrument_type IN ('CE', 'PE') AND name IS NOT NULL AND strike IS NOT NULL AND expiry >= dump_date
"""

_SELECTED_OPTIONS = f"""
SELECT * FROM ({ACTIVE_OPTIONS})
WHERE expiry_rank <= 2
WINDOW ladder AS (PARTITION BY dump_date, name, expiry)
QUALIFY 10 >= abs(rung - if(
    spot <> 0, first_value(rung) OVER (ladder ORDER BY abs(strike - spot), strike), (max(rung) OVER ladder + 1) // 2
))
"""

UPCOMING_EXPIRIES = f"""
SELECT dump_date, name, expiry_rank, expiry, (expiry - dump_date)::INTEGER AS days_to_expiry,
    list(DISTINCT strike ORDER BY strike) AS strikes, count(*) AS options
FROM ({ACTIVE_OPTIONS}) WHERE expiry_rank <= 2 GROUP BY ALL
"""

OPTION_UNIVERSE = f"""
SELECT dump_date, instrument_token, trading_symbol, name, expiry, strike, instrument_type, 'NFO' AS exchange, lot_size,
    tick_size
FROM ({_SELECTED_OPTIONS})
"""

ATM_PAIRS = f"""
WITH nearest AS (
    SELECT *, first_value(if(spot IS NULL, NULL, strike))
        OVER (PARTITION BY dump_date, name ORDER BY abs(strike - spot), strike) AS atm_strike
    FROM ({ACTIVE_OPTIONS}) WHERE expiry_rank = 1
)
SELECT dump_date, name, expiry, spot, atm_strike,
    arg_min(instrument_token, listing_id) FILTER (strike = atm_strike AND instrument_type = 'CE') AS ce_token,
    arg_min(instrument_token, listing_id) FILTER (strike = atm_strike AND instrument_type = 'PE') AS pe_token
FROM nearest GROUP BY ALL
"""

SUBSCRIPTION_SET = f"""
SELECT trade_date, instrument_token, o.present IS NOT NULL AS is_option, i.present IS NOT NULL AS is_index
FROM (SELECT dump_date AS trade_date, instrument_token, true AS present FROM ({_SELECTED_OPTIONS})) o
FULL JOIN (SELECT DISTINCT {utc_date("quoted_at")} AS trade_date, instrument_token, true AS present FROM index_quotes) i
    USING (trade_date, instrument_token)
"""

SUBSCRIPTION_CHANGES = f"""
WITH today AS (SELECT dump_date, instrument_token, trading_symbol FROM ({_SELECTED_OPTIONS})),
calendar AS (
    SELECT dump_date, lag(dump_date) OVER (ORDER BY dump_date) AS previous_date
    FROM (SELECT DISTINCT dump_date FROM instrument_dump)
),
day_before AS (
    SELECT c.dump_date, instrument_token, trading_symbol FROM calendar c JOIN today t ON t.dump_date = c.previous_date
)
SELECT *, 'subscribe' AS action FROM (FROM today EXCEPT FROM day_before)
UNION ALL
SELECT *, 'unsubscribe' FROM (FROM day_before EXCEPT FROM today)
"""

UNIVERSE_COUNTS = f"""
SELECT dump_date, name, count(instrument_token) AS option_tokens, count(*) FILTER (instrument_type = 'CE') AS calls,
    count(*) FILTER (instrument_type = 'PE') AS puts, count(DISTINCT expiry) AS expiries
FROM (SELECT DISTINCT dump_date, name FROM ({INSTRUMENT_MASTER}) WHERE name IS NOT NULL)
LEFT JOIN ({_SELECTED_OPTIONS}) USING (dump_date, name)
GROUP BY ALL
"""

DEFAULT_TRAINING_SYMBOLS = f"""
SELECT dump_date, row_number() OVER (PARTITION BY dump_date ORDER BY name, expiry, listing_id)::INTEGER AS choice_no,
    instrument_token, trading_symbol, instrument_type
FROM ({_SELECTED_OPTIONS})
QUALIFY choice_no <= 4
"""
