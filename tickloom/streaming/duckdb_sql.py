"""What the jobs of this package return, stated plainly in DuckDB SQL. The tests compare the two.

Input tables are views under their names. A stream's final table is computed from its whole input at once.
"""

from tickloom.plans.duckdb_sql import (
    TRAINING_SET,
    signal_candidates,
    apply_cooldown,
    feature_rows,
    with_indicators,
    with_moneyness,
    with_open_interest,
)
from tickloom.sources.duckdb_sql import (
    ARRIVAL_TIME_TICKS,
    INSTRUMENT_TICKS,
    IS_LATEST_VERSION,
    MERGED_TICK_TABLE,
    MESSAGE_TICKS,
    MESSAGE_VALIDATION,
    LATEST_TICK_VERSIONS,
    join_instrument_master,
    period_start,
    utc_date,
)

LATEST_QUOTES = f"""
SELECT instrument_token, ts, tick_id, last_price, volume, coalesce(depth.buy[1].price, 0) AS bid1_price,
    coalesce(depth.sell[1].price, 0) AS ask1_price
FROM ({INSTRUMENT_TICKS})
QUALIFY row_number() OVER (PARTITION BY instrument_token ORDER BY ts DESC, received_at DESC, tick_id DESC) = 1
"""

INGEST_RATES = f"""
SELECT window_start, ticks, ticks / 30 AS ticks_per_second,
    sum(ticks) OVER (ORDER BY window_start)::BIGINT AS total_ticks,
    total_ticks / (epoch(window_start) + 30 - epoch(min(window_start) OVER ())) AS overall_rate, last_received_at
FROM (
    SELECT {period_start("received_at", 30)} AS window_start, count(*) AS ticks, max(received_at) AS last_received_at
    FROM feed_ticks GROUP BY ALL
)
"""

LIVE_FEATURES = feature_rows(ARRIVAL_TIME_TICKS)

LIVE_PUT_CALL_RATIO = f"""
SELECT tick_id, received_at, name, put_oi, call_oi, pcr_oi FROM ({with_open_interest(join_instrument_master(ARRIVAL_TIME_TICKS))})
"""

LIVE_OPTION_SPOTS = f"""
SELECT tick_id, received_at, instrument_token, name, strike, spot, spot_tick_id
FROM ({with_moneyness(join_instrument_master(ARRIVAL_TIME_TICKS))})
"""

_ON_TIME_TICKS = f"""
SELECT * FROM ({INSTRUMENT_TICKS}) WHERE received_at <= ts + INTERVAL 10 SECOND QUALIFY {IS_LATEST_VERSION}
"""

ON_TIME_INDICATORS = f"""
SELECT instrument_token, ts, last_price, price_change_30s, high_30s, low_30s, rsi_14, bb_width
FROM ({with_indicators(_ON_TIME_TICKS)})
"""

FORWARD_LABELS = f"""SELECT ts, trading_symbol, mid_price, future_ts, future_price, "label" FROM ({TRAINING_SET})"""

SIGNALS_IN_LOG_ORDER = f"""
SELECT instrument_token, ts, score_id, trading_symbol, signal, confidence
FROM ({apply_cooldown(signal_candidates(), "instrument_token", "logged_at, score_id")})
"""

MINUTE_BARS = f"""
WITH minutes AS (
    SELECT instrument_token, {period_start("ts", 60)} AS minute_start, {utc_date("ts")} AS day, count(*) AS ticks,
        arg_min(last_price, ts) AS open, max(last_price) AS high, min(last_price) AS low,
        arg_max(last_price, ts) AS close, max(volume) AS volume, arg_max(oi, ts) FILTER (oi <> 0) AS open_interest
    FROM ({LATEST_TICK_VERSIONS}) WHERE last_price > 0 GROUP BY ALL
), running AS (
    SELECT *, max(volume) OVER (PARTITION BY instrument_token, day ORDER BY minute_start) AS day_volume FROM minutes
)
SELECT instrument_token, minute_start, ticks, open, high, low, close, day_volume,
    day_volume - lag(day_volume, 1, 0) OVER (PARTITION BY instrument_token, day ORDER BY minute_start) AS traded,
    open_interest
FROM running
"""

CONNECTION_REPORTS = """
WITH arrivals AS (
    SELECT 'ticks' AS connection, epoch_us(received_at) AS arrived FROM feed_ticks
    UNION ALL
    SELECT 'messages', epoch_us(received_at) FROM feed_messages
), totals AS (
    SELECT DISTINCT connection, arrived, count(*) OVER (PARTITION BY connection ORDER BY arrived) AS total FROM arrivals
), due AS (
    SELECT unnest(['ticks', 'messages']) AS connection, reported
    FROM (
        SELECT unnest(generate_series(min(arrived) + 30000000, max(arrived) + 30000000, 30000000)) AS reported
        FROM arrivals
    )
)
SELECT due.connection, make_timestamptz(reported) AS reported_at, coalesce(total, 0) AS total_received,
    (reported - arrived) / 1000000 AS silent_seconds, coalesce(silent_seconds <= 30, false) AS connected
FROM due ASOF LEFT JOIN totals ON due.connection = totals.connection AND reported > arrived
"""

STORE_BY_DAY_AND_SYMBOL = f"""
SELECT {utc_date("ts")} AS trade_date, trading_symbol, count(*) FILTER (kind = 'tick') AS tick_rows,
    count(*) FILTER (kind = 'feature') AS feature_rows, count(*) FILTER (kind = 'signal') AS signal_rows,
    max(ts) FILTER (kind = 'tick') AS last_tick_ts,
    last(last_price ORDER BY ts, instrument_token) FILTER (kind = 'tick') AS last_price,
    last(signal ORDER BY ts, instrument_token) FILTER (kind = 'signal') AS last_signal
FROM (
    SELECT 'tick' AS kind, ts, instrument_token, trading_symbol, last_price FROM ({MERGED_TICK_TABLE})
    UNION ALL BY NAME
    SELECT 'feature' AS kind, ts, trading_symbol FROM stored_features
    UNION ALL BY NAME
    SELECT 'signal' AS kind, ts, instrument_token, trading_symbol, signal FROM stored_signals
)
GROUP BY 1, 2
"""

_ARRIVAL_TIME_MESSAGE_TICKS = """
SELECT * REPLACE (
    received_at AS ts, coalesce(last_price, 0) AS last_price, coalesce(volume, 0) AS volume, coalesce(oi, 0) AS oi
)
FROM numbered WHERE instrument_token <> 0
"""

# The trace without its last three columns: signals come from a recurrent network, which SQL cannot state.
MESSAGE_TRACE_UP_TO_FEATURES = f"""
WITH numbered AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER (ORDER BY received_at, tick_id) AS tick_id) FROM ({MESSAGE_TICKS})
)
SELECT m.message_id, coalesce(tick_no, 0) AS tick_no, m.received_at, status, t.ts AS event_ts, t.instrument_token,
    t.stored, f.* EXCLUDE (tick_id, ts, instrument_token, trading_symbol)
FROM (SELECT DISTINCT message_id, received_at FROM feed_messages) m
JOIN ({MESSAGE_VALIDATION}) USING (message_id)
LEFT JOIN (SELECT *, {IS_LATEST_VERSION} AS stored FROM numbered) t USING (message_id)
LEFT JOIN ({feature_rows(_ARRIVAL_TIME_MESSAGE_TICKS)}) f ON f.tick_id = t.tick_id
"""
