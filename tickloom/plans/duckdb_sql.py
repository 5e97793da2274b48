"""DuckDB reference queries that the tests compare with the output of this package's jobs.

Input tables are registered as views of the same name. The queries favor clarity over performance: indicators are
computed by collecting each tick's history into a list and scanning it.
"""

from functools import reduce

from tickloom.plans.options import NORMAL_TAIL_DENOMINATOR, NORMAL_TAIL_NUMERATOR
from tickloom.schemas import FEATURE_COLUMNS
from tickloom.sources.duckdb_sql import (
    DISTINCT_TICKS,
    EVENT_TIME,
    INSTRUMENT_TICKS,
    IS_LATEST_VERSION,
    ACTIVE_OPTIONS,
    LATEST_TICK_VERSIONS,
    join_instrument_master,
    period_start,
    utc_date,
)

FEATURE_LIST = ", ".join(FEATURE_COLUMNS)
ALL_FINITE = " AND ".join(f"isfinite({name})" for name in FEATURE_COLUMNS)
FEATURE_VECTOR = f"list_transform([{FEATURE_LIST}], lambda v: if(isfinite(v), v, 0))"

LISTED_TICKS = join_instrument_master(LATEST_TICK_VERSIONS)


def _with_row_number(ticks_sql: str) -> str:
    return f"SELECT *, row_number() OVER (ORDER BY ts, tick_id) AS place FROM ({ticks_sql})"


def with_open_interest(ticks_sql: str) -> str:
    """Build a query that sums the latest put and call open interest of each tick's underlying, skipping null names."""
    return f"""
    WITH numbered AS ({_with_row_number(ticks_sql)}),
    reports AS (SELECT * FROM numbered WHERE instrument_type IN ('CE', 'PE') AND oi <> 0),
    questions AS (
        SELECT place, name, o.instrument_type, o.trading_symbol
        FROM numbered JOIN (SELECT DISTINCT name, instrument_type, trading_symbol FROM reports) o USING (name)
    ),
    sums AS (
        SELECT q.place, sum(r.oi) FILTER (q.instrument_type = 'PE') AS puts,
            sum(r.oi) FILTER (q.instrument_type = 'CE') AS calls
        FROM questions q ASOF JOIN reports r USING (name, instrument_type, trading_symbol, place)
        GROUP BY ALL
    )
    SELECT *, coalesce(puts, 0)::BIGINT AS put_oi, coalesce(calls, 0)::BIGINT AS call_oi,
        if(call_oi > 0, put_oi / call_oi, 1) AS pcr_oi
    FROM numbered LEFT JOIN sums USING (place)
    WHERE name IS NOT NULL
    """


def with_moneyness(ticks_sql: str) -> str:
    return f"""
    WITH numbered AS ({_with_row_number(ticks_sql)})
    SELECT o.*, i.last_price AS spot, i.ts AS spot_ts, i.tick_id AS spot_tick_id,
        nullif(greatest(o.expiry - {utc_date("o.ts")}, 0), 0) / 365 AS years_to_expiry,
        if(spot > 0 AND o.strike > 0, abs(o.last_price - o.strike) / o.strike, 0) AS atm_distance_pct,
        if(spot > 0 AND o.strike > 0, abs(spot - o.strike) / spot, 0) AS spot_distance_pct
    FROM (SELECT * FROM numbered WHERE instrument_type IN ('CE', 'PE')) o
    ASOF LEFT JOIN (SELECT * FROM numbered WHERE instrument_type = 'INDEX') i ON o.name = i.name AND o.place > i.place
    """


def _normal_cdf(x: str) -> str:
    numerator, denominator = (
        reduce(
            lambda acc, coef: f"({acc} * least(abs({x}), 40) + {coef})",
            (f"{c!r}::DOUBLE" for c in polynomial),
        )
        for polynomial in (NORMAL_TAIL_NUMERATOR, NORMAL_TAIL_DENOMINATOR)
    )
    return (
        f"abs(({x} > 0)::INTEGER - exp(-{x} * {x} / 2) * {numerator} / {denominator})"
    )


def _with_black_scholes_price(options_table: str, volatility: str) -> str:
    return f"""
    SELECT *, spot * {_normal_cdf("d1")} - present_strike * {_normal_cdf("d2")}
        + if(instrument_type = 'PE', present_strike - spot, 0) AS model_value
    FROM (
        SELECT *, ({volatility})::DOUBLE AS v, strike * exp(-0.065 * years_to_expiry) AS present_strike,
            (ln(spot / strike) + (0.065 + v * v / 2) * years_to_expiry) / (v * sqrt(years_to_expiry)) AS d1,
            d1 - v * sqrt(years_to_expiry) AS d2
        FROM {options_table}
    )
    """


def with_implied_volatility(ticks_sql: str) -> str:
    """Build a query that solves for implied volatility by bisection over the allowed range."""
    return f"""
    WITH RECURSIVE option_ticks AS ({with_moneyness(ticks_sql)}),
    bisection AS (
        SELECT tick_id, instrument_type, last_price, spot, strike, years_to_expiry,
            0.001::DOUBLE AS low, 5::DOUBLE AS high, 0 AS halvings, NULL::DOUBLE AS miss
        FROM option_ticks
        WHERE last_price > 0 AND spot > 0 AND strike > 0 AND years_to_expiry > 0
            AND last_price >= if(instrument_type = 'CE', spot - strike, strike - spot)
        UNION ALL
        SELECT tick_id, instrument_type, last_price, spot, strike, years_to_expiry,
            if(model_value < last_price, v, low), if(model_value < last_price, high, v), halvings + 1,
            abs(model_value - last_price)
        FROM ({_with_black_scholes_price("bisection", "(low + high) / 2")})
        WHERE halvings < 50
    )
    SELECT o.*, coalesce(b.low, 0) AS iv_approx, iv_approx > 0 AS solved
    FROM option_ticks o LEFT JOIN (SELECT * FROM bisection WHERE halvings = 50 AND miss <= 1e-6) b USING (tick_id)
    """


LATEST_OPEN_INTEREST = f"""
SELECT name, instrument_type, trading_symbol, oi, ts
FROM ({LISTED_TICKS})
WHERE instrument_type IN ('CE', 'PE') AND name IS NOT NULL AND oi <> 0
QUALIFY row_number() OVER (PARTITION BY name, instrument_type, trading_symbol ORDER BY ts DESC, tick_id DESC) = 1
"""

PUT_CALL_RATIO = f"SELECT instrument_token, ts, name, put_oi, call_oi, pcr_oi FROM ({with_open_interest(LISTED_TICKS)})"

OPTION_SPOTS = f"SELECT instrument_token, ts, name, last_price, spot, spot_ts FROM ({with_moneyness(LISTED_TICKS)})"

MONEYNESS = f"""
SELECT instrument_token, ts, instrument_type, last_price, strike, spot, years_to_expiry, atm_distance_pct,
    spot_distance_pct
FROM ({with_moneyness(LISTED_TICKS)})
"""

MODEL_VALUES = f"""
WITH priceable AS (SELECT * FROM ({MONEYNESS}) WHERE spot > 0 AND strike > 0 AND years_to_expiry > 0)
SELECT instrument_token, ts, instrument_type, last_price, model_value,
    greatest(if(instrument_type = 'CE', spot - strike, strike - spot), 0) AS intrinsic_value
FROM ({_with_black_scholes_price("priceable", "0.3")})
"""

IMPLIED_VOLATILITY = f"""
SELECT instrument_token, ts, instrument_type, last_price, strike, spot, years_to_expiry, iv_approx, solved
FROM ({with_implied_volatility(LISTED_TICKS)})
"""

VOLATILITY_SURFACE = f"""
SELECT {utc_date("ts")} AS trade_date, name, expiry, strike, instrument_type, count(*) AS solved_ticks,
    avg(iv_approx) AS mean_iv, min(iv_approx) AS min_iv, max(iv_approx) AS max_iv,
    last(iv_approx ORDER BY ts, instrument_token) AS last_iv
FROM ({with_implied_volatility(LISTED_TICKS)})
WHERE solved
GROUP BY ALL
"""

CLOSING_CHAIN = f"""
SELECT {utc_date("ts")} AS trade_date, name, expiry, strike,
    last(last_price ORDER BY ts, tick_id) FILTER (instrument_type = 'CE' AND last_price > 0) AS call_price,
    last(oi ORDER BY ts, tick_id) FILTER (instrument_type = 'CE' AND oi <> 0) AS call_oi,
    last(last_price ORDER BY ts, tick_id) FILTER (instrument_type = 'PE' AND last_price > 0) AS put_price,
    last(oi ORDER BY ts, tick_id) FILTER (instrument_type = 'PE' AND oi <> 0) AS put_oi
FROM ({LISTED_TICKS})
WHERE instrument_type IN ('CE', 'PE') AND name IS NOT NULL AND expiry IS NOT NULL AND strike IS NOT NULL
GROUP BY ALL
"""

ATM_STRIKE_CHANGES = f"""
WITH struck AS (
    SELECT t.instrument_token, ts, tick_id, dump_date, name, last_price AS spot,
        first(o.strike ORDER BY abs(o.strike - last_price), o.strike) AS atm_strike
    FROM ({join_instrument_master(LATEST_TICK_VERSIONS)}) t JOIN ({ACTIVE_OPTIONS}) o USING (dump_date, name)
    WHERE t.instrument_type = 'INDEX' AND last_price > 0 AND expiry_rank = 1
    GROUP BY ALL
)
SELECT * EXCLUDE (tick_id), lag(atm_strike) OVER (PARTITION BY dump_date, name ORDER BY ts, tick_id) AS previous_strike
FROM struck
QUALIFY previous_strike IS DISTINCT FROM atm_strike
"""


def with_book_features(ticks_sql: str) -> str:
    return f"""
    WITH sides AS (
        SELECT *, depth.buy[1].price AS bid, depth.sell[1].price AS ask,
            coalesce(depth.buy[1].quantity, 0) AS bids_1, coalesce(depth.sell[1].quantity, 0) AS asks_1,
            coalesce(list_sum(list_transform(depth.buy[1:3], lambda b: b.quantity)), 0) AS bids_3,
            coalesce(list_sum(list_transform(depth.sell[1:3], lambda a: a.quantity)), 0) AS asks_3
        FROM ({ticks_sql})
    )
    SELECT *, if(bid <> 0 AND ask <> 0, ask - bid, 0) AS bid_ask_spread,
        if(bid <> 0 AND ask <> 0, (bid + ask) / 2, last_price) AS mid_price,
        if(bids_1 + asks_1 > 0, (bids_1 - asks_1) / (bids_1 + asks_1), 0) AS order_book_imbalance,
        if(bids_3 + asks_3 > 0, (bids_3 - asks_3) / (bids_3 + asks_3), 0) AS depth_imbalance_l3,
        CASE WHEN sell_quantity > 0 THEN coalesce(buy_quantity, 0) / sell_quantity WHEN buy_quantity > 0 THEN 1 ELSE 0
        END AS buy_sell_ratio
    FROM sides
    """


def _price_change(seconds: int) -> str:
    past_price = f"nullif(list_filter(history, lambda h: h.us <= us - {seconds}000000)[-1].price, 0)"
    return f"coalesce((last_price - {past_price}) / {past_price}, 0) AS price_change_{seconds}s"


def with_indicators(ticks_sql: str) -> str:
    return f"""
    WITH stepped AS (
        SELECT *, epoch_us(ts) AS us, volume - lag(volume) OVER timeline AS traded,
            last_price - lag(last_price) OVER timeline AS moved
        FROM ({ticks_sql})
        WINDOW timeline AS (PARTITION BY instrument_token ORDER BY ts, tick_id)
    ),
    histories AS (
        SELECT *, list(struct_pack(us, price := last_price, volume, oi, traded, moved))
            OVER (PARTITION BY instrument_token ORDER BY ts, tick_id ROWS 599 PRECEDING) AS history
        FROM stepped
    ),
    parts AS (
        SELECT *, list_filter(history, lambda h: h.us >= us - 30000000) AS recent,
            list_sum(list_transform(history[2:], lambda h: h.traded)) AS all_traded,
            list_aggregate(list_transform(history[2:], lambda h: h.price * h.traded), 'fsum') AS turnover,
            list_sum(list_transform(history[-14:], lambda h: greatest(h.moved, 0))) AS rises,
            list_sum(list_transform(history[-14:], lambda h: greatest(-h.moved, 0))) AS falls,
            if(len(history) < 20, [last_price], list_transform(history[-20:], lambda h: h.price)) AS band_prices
        FROM histories
    )
    SELECT * EXCLUDE (history, recent, band_prices), len(history) AS history_size,
        {_price_change(1)}, {_price_change(5)}, {_price_change(30)},
        if(volume > 0 AND all_traded > 0, turnover / all_traded, last_price) AS vwap,
        if(vwap > 0, (last_price - vwap) / vwap, 0) AS vwap_deviation,
        len(recent)::INTEGER AS ticks_30s, (volume - recent[1].volume) / 30 AS volume_rate,
        list_max(list_transform(recent, lambda h: h.price)) AS high_30s,
        list_min(list_transform(recent, lambda h: h.price)) AS low_30s, high_30s - low_30s AS range_30s,
        if(oi > 0, (oi - history[1].oi) / coalesce(nullif(us - history[1].us, 0) / 1e6, 1), 0) AS oi_change_rate,
        CASE WHEN len(history) < 15 THEN 50 WHEN falls = 0 THEN 100 ELSE 100 - 100 / (1 + rises / falls) END AS rsi_14,
        list_avg(band_prices) + 2 * list_stddev_pop(band_prices) AS bb_upper,
        list_avg(band_prices) - 2 * list_stddev_pop(band_prices) AS bb_lower,
        if(list_avg(band_prices) > 0, (bb_upper - bb_lower) / list_avg(band_prices), 0) AS bb_width
    FROM parts
    """


def _select_indicators(columns: str) -> str:
    return f"SELECT instrument_token, ts, {columns} FROM ({with_indicators(LATEST_TICK_VERSIONS)})"


BOOK_FEATURES = f"""
SELECT instrument_token, ts, bid_ask_spread, mid_price, order_book_imbalance, depth_imbalance_l3, buy_sell_ratio
FROM ({with_book_features(LATEST_TICK_VERSIONS)})
"""
PRICE_CHANGES = _select_indicators(
    "last_price, price_change_1s, price_change_5s, price_change_30s"
)
VWAP_DEVIATION = _select_indicators("vwap, vwap_deviation")
RECENT_ACTIVITY = _select_indicators(
    "ticks_30s, volume_rate, high_30s, low_30s, range_30s"
)
RELATIVE_STRENGTH = _select_indicators("rsi_14")
BOLLINGER_BANDS = _select_indicators("bb_upper, bb_lower, bb_width")
OI_CHANGE_RATE = _select_indicators("oi, oi_change_rate")


def feature_rows(ticks_sql: str) -> str:
    return f"""
    WITH all_ticks AS ({join_instrument_master(ticks_sql)})
    SELECT tick_id, ts, instrument_token, trading_symbol, {FEATURE_LIST}
    FROM (
        SELECT t.*, coalesce(v.iv_approx, 0) AS iv_approx, coalesce(v.atm_distance_pct, 0) AS atm_distance_pct,
            coalesce(p.pcr_oi, 1) AS pcr_oi
        FROM ({with_book_features(with_indicators("FROM all_ticks"))}) t
        LEFT JOIN ({with_implied_volatility("FROM all_ticks")}) v USING (tick_id)
        LEFT JOIN ({with_open_interest("FROM all_ticks")}) p USING (tick_id)
    )
    WHERE last_price > 0 AND history_size >= 5
    """


BACKFILLED_FEATURES = (
    f"SELECT * EXCLUDE (tick_id) FROM ({feature_rows(LATEST_TICK_VERSIONS)})"
)

FEATURES_SINCE_LAST_DAY_FIRST_TICK = f"""
SELECT * FROM ({BACKFILLED_FEATURES})
WHERE ts >= (
    SELECT min({EVENT_TIME}) FROM feed_ticks
    WHERE instrument_token <> 0 AND {utc_date("received_at")} = (SELECT {utc_date("max(received_at)")} FROM feed_ticks)
)
"""


def with_labels(source_sql: str, horizon: str = "60") -> str:
    return f"""
    WITH prices AS (
        SELECT trading_symbol, ts, arg_min(last_price, instrument_token) AS price FROM stored_ticks GROUP BY ALL
    ),
    matched AS (
        SELECT r.*, p.ts AS next_ts, p.price AS next_price,
            p.ts <= r.due + INTERVAL 30 SECOND AND isfinite(mid_price) AND mid_price > 0 AS usable
        FROM (SELECT *, ts + to_seconds({horizon}) AS due FROM ({source_sql})) r
        ASOF LEFT JOIN prices p ON r.trading_symbol = p.trading_symbol AND p.ts >= r.due
    )
    SELECT * EXCLUDE (due, next_ts, next_price, usable),
        if(usable, next_ts, NULL) AS future_ts, if(usable, next_price, NULL) AS future_price,
        (future_price - mid_price) / mid_price AS future_return, (future_return > 0.003)::INTEGER AS "label"
    FROM matched
    """


def apply_cooldown(candidates_sql: str, keys: str, order: str) -> str:
    """Build a query that keeps the first candidate per key, then each one at least 30 seconds after the last kept."""
    return f"""
    WITH RECURSIVE numbered AS (
        SELECT *, dense_rank() OVER (ORDER BY {keys}) AS key_no,
            row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS place
        FROM ({candidates_sql})
    ),
    passed AS (
        SELECT key_no, place, ts FROM numbered WHERE place = 1
        UNION ALL
        SELECT n.key_no, min(n.place), arg_min(n.ts, n.place)
        FROM passed p JOIN numbered n
            ON n.key_no = p.key_no AND n.place > p.place AND n.ts >= p.ts + INTERVAL 30 SECOND
        GROUP BY n.key_no
    )
    SELECT * FROM numbered SEMI JOIN passed USING (key_no, place)
    """


DISTINCT_FEATURES = "SELECT DISTINCT ON (ts, trading_symbol) * FROM stored_features"

TRAINING_SET = f"""
SELECT ts, trading_symbol, instrument_token, {FEATURE_LIST}, future_ts, future_price, "label"
FROM ({with_labels(DISTINCT_FEATURES)})
WHERE "label" IS NOT NULL
"""

LABEL_BALANCE = f"""
SELECT *, 100 * up / nullif(labelled, 0) AS up_pct, 100 - up_pct AS down_pct
FROM (
    SELECT trading_symbol, {utc_date("ts")} AS trade_date, count(*) AS feature_rows, count("label") AS labelled,
        count(*) FILTER ("label" = 1) AS up
    FROM ({with_labels(DISTINCT_FEATURES)})
    GROUP BY ALL
)
"""

_ROWS_PER_HORIZON = f"SELECT *, unnest([15, 30, 60, 120, 300]) AS horizon_seconds FROM ({DISTINCT_FEATURES})"

HORIZON_SWEEP = f"""
SELECT trading_symbol, horizon_seconds, count("label") AS labelled, count(*) FILTER ("label" = 1) AS up,
    avg(future_return) AS mean_return
FROM ({with_labels(_ROWS_PER_HORIZON, "horizon_seconds")})
GROUP BY ALL
"""

ROW_VALIDATION = f"""
WITH judged AS (
    SELECT ts, trading_symbol, [{FEATURE_LIST}] AS x,
        CASE WHEN list_count(x) < len(x) THEN 'null'
            WHEN len(list_filter(x, lambda v: isnan(v))) > 0 THEN 'nan'
            WHEN len(list_filter(x, lambda v: isinf(v))) > 0 THEN 'infinite' ELSE 'clean' END AS verdict
    FROM stored_features
)
SELECT trading_symbol, count(*) AS stored_rows, count(DISTINCT ts) AS distinct_rows,
    count(DISTINCT ts) FILTER (verdict = 'null') AS null_rows, count(DISTINCT ts) FILTER (verdict = 'nan') AS nan_rows,
    count(DISTINCT ts) FILTER (verdict = 'infinite') AS infinite_rows,
    count(DISTINCT ts) FILTER (verdict = 'clean') AS clean_rows, clean_rows >= 5000 AS enough_rows
FROM judged GROUP BY trading_symbol
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT ts, trading_symbol, row_number() OVER (ORDER BY ts, trading_symbol) AS row_no,
    if(row_no <= count(*) OVER () * 4 // 5, 'train', 'test') AS split
FROM ({DISTINCT_FEATURES}) WHERE {ALL_FINITE}
"""

CLASS_WEIGHTS = f"""
SELECT trading_symbol, count(*) FILTER (trains) AS train_rows, count(*) FILTER (NOT trains) AS test_rows,
    avg("label") FILTER (trains) AS up_share, if(up_share > 0, (1 - up_share) / up_share, 1) AS up_weight
FROM (
    SELECT *, row_number() OVER (symbol ORDER BY ts) <= count(*) OVER symbol * 4 // 5 AS trains
    FROM ({TRAINING_SET}) WHERE {ALL_FINITE}
    WINDOW symbol AS (PARTITION BY trading_symbol)
)
GROUP BY trading_symbol
"""

_ONE_ROW_PER_FEATURE = f"""
unnest({list(FEATURE_COLUMNS)}) AS feature, unnest(range({len(FEATURE_COLUMNS)}))::INTEGER AS feature_no,
unnest([{FEATURE_LIST}]) AS v
"""

SCALER_STATISTICS = f"""
SELECT trading_symbol, feature, feature_no, count(*) AS row_count, favg(v) AS mean, stddev_pop(v) AS std,
    if(min(v) = max(v), 1, std) AS scale
FROM (SELECT trading_symbol, {_ONE_ROW_PER_FEATURE} FROM ({DISTINCT_FEATURES}) WHERE {ALL_FINITE})
GROUP BY trading_symbol, feature, feature_no
"""

TRAINING_MATRIX = f"""
WITH examples AS (
    SELECT *, row_number() OVER (ORDER BY ts, trading_symbol) <= count(*) OVER () * 4 // 5 AS trains
    FROM ({TRAINING_SET}) WHERE {ALL_FINITE}
),
cells AS (SELECT ts, trading_symbol, trains, "label", {_ONE_ROW_PER_FEATURE} FROM examples),
scalers AS (
    SELECT feature_no, favg(v) AS m, if(min(v) = max(v), 1, stddev_pop(v)) AS s, avg("label") AS p
    FROM cells WHERE trains GROUP BY feature_no
)
SELECT ts, trading_symbol, if(trains, 'train', 'test') AS split, "label",
    any_value(if(trains AND "label" = 1, (1 - p) / p, 1)) AS weight,
    list((v - coalesce(m, 0)) / coalesce(s, 1) ORDER BY feature_no) AS features
FROM cells LEFT JOIN scalers USING (feature_no)
GROUP BY ALL
"""

TRAINING_SEQUENCES = f"""
SELECT ts, trading_symbol, "label", min(ts) OVER past AS first_ts, max(ts) OVER past AS last_ts,
    list(x) OVER past AS sequence
FROM (SELECT *, {FEATURE_VECTOR} AS x FROM ({TRAINING_SET}))
WINDOW past AS (PARTITION BY trading_symbol ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER past = 60
"""

SCORING_SEQUENCES = f"""
SELECT ts, trading_symbol, instrument_token, len(steps)::INTEGER AS real_steps,
    list_concat(repeat([repeat([0::DOUBLE], {len(FEATURE_COLUMNS)})], 60 - len(steps)), steps) AS sequence
FROM (
    SELECT *, list({FEATURE_VECTOR})
        OVER (PARTITION BY instrument_token ORDER BY ts, trading_symbol ROWS 59 PRECEDING) AS steps
    FROM ({DISTINCT_FEATURES}) WHERE instrument_token <> 0
)
WHERE len(steps) >= 5
"""

DISTINCT_SCORES = "SELECT DISTINCT * FROM model_scores"


def _vote(prob: str, threshold_pct: str = "65") -> str:
    return f"if({prob} >= {threshold_pct} / 100, 'BUY_CE', if({prob} <= (100 - {threshold_pct}) / 100, 'BUY_PE', 'HOLD'))"


def _decisions(scores_sql: str, threshold_pct: str) -> str:
    return f"""
    SELECT *, {_vote("tree_prob", threshold_pct)} AS tree_signal,
        coalesce(greatest(tree_prob, 1 - tree_prob), 0) AS tree_confidence,
        {_vote("sequence_prob", threshold_pct)} AS sequence_signal,
        coalesce(if(sequence_signal = 'BUY_PE', 1 - sequence_prob, sequence_prob), 0) AS sequence_confidence,
        if(sequence_version IS NULL OR tree_signal = sequence_signal, tree_signal, 'HOLD') AS signal,
        CASE WHEN sequence_version IS NULL THEN tree_confidence
            WHEN signal <> 'HOLD' THEN (tree_confidence + sequence_confidence) / 2 ELSE 0 END AS confidence
    FROM ({scores_sql})
    """


def signal_candidates(
    scores_sql: str = DISTINCT_SCORES, threshold_pct: str = "65"
) -> str:
    return f"SELECT * FROM ({_decisions(scores_sql, threshold_pct)}) WHERE instrument_token <> 0 AND signal <> 'HOLD'"


ENSEMBLE_DECISIONS = f"""
SELECT score_id, tree_signal, tree_confidence, sequence_signal, sequence_confidence, signal, confidence
FROM ({_decisions(DISTINCT_SCORES, "65")})
"""

_COUNTED_CANDIDATES = f"SELECT *, count(*) OVER (PARTITION BY instrument_token) AS total FROM ({signal_candidates()})"

SIGNALS_AFTER_COOLDOWN = f"""
SELECT instrument_token, ts, score_id, trading_symbol, signal, confidence,
    if(signal = 'BUY_CE', 'UP', 'DOWN') AS predicted_direction,
    coalesce(lead(place) OVER (PARTITION BY instrument_token ORDER BY place) - 1, total) - place AS suppressed
FROM ({apply_cooldown(_COUNTED_CANDIDATES, "instrument_token", "ts, score_id")})
"""

TREE_SCORES = f"""
WITH RECURSIVE model AS (SELECT * FROM tree_models ORDER BY saved_at DESC, version DESC LIMIT 1),
nodes AS (
    SELECT tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree, recursive := true)
    FROM (SELECT generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM model)
),
inputs AS (
    SELECT *, row_number() OVER (ORDER BY ts, trading_symbol) AS row_no, {FEATURE_VECTOR} AS x
    FROM ({DISTINCT_FEATURES})
),
scaled AS (
    SELECT row_no, generate_subscripts(x, 1) - 1 AS feature,
        (unnest(x) - unnest((SELECT scaler_mean FROM model))) / unnest((SELECT scaler_scale FROM model)) AS z
    FROM inputs
),
visits AS (
    SELECT row_no, unnest((SELECT generate_series(1, len(trees)) FROM model)) AS tree_no, 0 AS node_no FROM inputs
    UNION ALL
    SELECT row_no, tree_no, if(z < threshold, below, above)
    FROM visits JOIN nodes USING (tree_no, node_no) JOIN scaled USING (row_no, feature)
),
margins AS (SELECT row_no, sum(leaf) AS margin FROM visits JOIN nodes USING (tree_no, node_no) GROUP BY row_no)
SELECT ts, trading_symbol, instrument_token, (SELECT version FROM model) AS model_version,
    1 / (1 + exp(-margin)) AS prob_up, {_vote("prob_up")} AS signal,
    coalesce(greatest(prob_up, 1 - prob_up), 0) AS confidence
FROM inputs LEFT JOIN margins USING (row_no)
"""

_PREDICTIONS = f"""
SELECT * FROM (
    SELECT {period_start("ts", 3600)} AS hour_start, "label", unnest(['tree', 'sequence']) AS model_kind,
        unnest([tree_version, sequence_version]) AS model_version, unnest([tree_prob, sequence_prob]) AS prob
    FROM ({with_labels(DISTINCT_SCORES)})
)
WHERE "label" IS NOT NULL AND prob IS NOT NULL
"""

CLASSIFICATION_REPORT = f"""
SELECT model_version AS tree_version,
    count(*) FILTER (prob > 0.5 AND "label" = 1) AS true_up, count(*) FILTER (prob > 0.5 AND "label" = 0) AS false_up,
    count(*) FILTER (prob <= 0.5 AND "label" = 0) AS true_down,
    count(*) FILTER (prob <= 0.5 AND "label" = 1) AS false_down,
    (true_up + true_down) / count(*) AS accuracy,
    if(true_up > 0, true_up / (true_up + false_up), 0) AS precision_up,
    if(true_up > 0, true_up / (true_up + false_down), 0) AS recall_up,
    if(true_up > 0, 2 * precision_up * recall_up / (precision_up + recall_up), 0) AS f1_up
FROM ({_PREDICTIONS})
WHERE model_kind = 'tree' AND model_version IS NOT NULL
GROUP BY model_version
"""


def _auc_by_group(group_col: str) -> str:
    """Build a query that computes AUC per group with the rank-sum formula, using mean ranks for tied probabilities."""
    return f"""
    SELECT model_kind, {group_col}, count(*) FILTER ("label" = 1) AS positives, count(*) FILTER ("label" = 0) AS negatives,
        (sum(mean_rank * "label") - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, (rank() OVER by_prob + count(*) OVER by_prob) / 2 AS mean_rank
        FROM ({_PREDICTIONS}) WHERE {group_col} IS NOT NULL
        WINDOW by_prob AS (PARTITION BY model_kind, {group_col} ORDER BY prob)
    )
    GROUP BY model_kind, {group_col}
    """


AUC_BY_VERSION = _auc_by_group("model_version")
AUC_BY_HOUR = _auc_by_group("hour_start")

_THRESHOLDS = "unnest([55, 60, 65, 70, 75, 80, 85, 90]) AS threshold_pct"
_THRESHOLD_CANDIDATES = signal_candidates(
    f"SELECT *, {_THRESHOLDS} FROM ({with_labels(DISTINCT_SCORES)})", "threshold_pct"
)

THRESHOLD_SWEEP = f"""
SELECT threshold_pct, count(signal) AS signals, count("label") AS labelled,
    count(*) FILTER ((signal = 'BUY_CE') = ("label" = 1)) AS hits, hits / nullif(labelled, 0) AS hit_rate
FROM (SELECT {_THRESHOLDS})
LEFT JOIN ({apply_cooldown(_THRESHOLD_CANDIDATES, "threshold_pct, instrument_token", "ts, score_id")}) USING (threshold_pct)
GROUP BY threshold_pct
"""

SIGNAL_OUTCOMES = f"""
WITH priced AS (
    SELECT s.*,
        (SELECT arg_max(last_price, t.ts) FROM stored_ticks t
            WHERE t.instrument_token = s.instrument_token AND t.ts <= s.ts) AS start_price,
        (SELECT arg_min(last_price, t.ts) FROM stored_ticks t
            WHERE t.instrument_token = s.instrument_token
                AND t.ts BETWEEN s.ts + INTERVAL 60 SECOND AND s.ts + INTERVAL 90 SECOND) AS end_price
    FROM (SELECT DISTINCT * FROM stored_signals) s
),
returns AS (SELECT *, if(start_price > 0, (end_price - start_price) / start_price, NULL) AS change FROM priced)
SELECT {utc_date("ts")} AS trade_date, model_name, model_version, signal, count(*) AS signals, count(change) AS judged,
    count(*) FILTER (signal = 'BUY_CE' AND change > 0.003 OR signal = 'BUY_PE' AND change <= 0.003) AS hits,
    avg(confidence) AS mean_confidence, hits / nullif(judged, 0) AS hit_rate, avg(change) AS mean_return
FROM returns
GROUP BY trade_date, model_name, model_version, signal
"""

STAGE_COUNTERS = f"""
WITH staged AS (
    SELECT *, {IS_LATEST_VERSION} AS is_stored,
        CASE WHEN instrument_token = 0 THEN 'without_token'
            WHEN row_number() OVER (PARTITION BY instrument_token ORDER BY received_at, tick_id) < 5 THEN 'warming_up'
            WHEN last_price > 0 THEN 'computed' ELSE 'without_price' END AS stage
    FROM ({DISTINCT_TICKS}) JOIN (SELECT tick_id, count(*) AS copies FROM feed_ticks GROUP BY tick_id) USING (tick_id)
)
SELECT {utc_date("received_at")} AS received_date, sum(copies)::BIGINT AS rows_received, count(*) AS ticks,
    count(*) FILTER (stage = 'without_token') AS without_token, count(*) FILTER (stage = 'warming_up') AS warming_up,
    count(*) FILTER (stage = 'without_price') AS without_price,
    count(*) FILTER (stage = 'computed') AS features_computed, count(*) FILTER (is_stored) AS ticks_stored
FROM staged GROUP BY ALL
"""

LATE_TICK_REPORT = f"""
WITH lagged AS (
    SELECT *, greatest(epoch_us(max(ts) OVER earlier) - epoch_us(ts), 0) / 1e6 AS behind
    FROM ({INSTRUMENT_TICKS})
    WINDOW earlier AS (
        PARTITION BY instrument_token ORDER BY received_at, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT instrument_token, {utc_date("received_at")} AS received_date, count(*) AS ticks,
    count(*) FILTER (behind > 0) AS out_of_order, count(*) FILTER (behind > 10) AS over_10s,
    max(behind) AS max_lag_seconds
FROM lagged GROUP BY ALL
"""

FEED_OUTAGES = f"""
SELECT *, (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (
    SELECT received_date, lag(received_at) OVER (PARTITION BY received_date ORDER BY received_at) AS silent_from,
        received_at AS resumed_at
    FROM (SELECT received_at, {utc_date("received_at")} AS received_date FROM feed_ticks)
)
WHERE silent_seconds > 30
"""

PAPER_TRADES = f"""
WITH quotes AS (FROM stored_ticks WHERE bid1_price > 0 AND ask1_price > 0),
filled AS (
    SELECT s.ts, s.instrument_token, s.trading_symbol, s.confidence, s.model_name, s.buys,
        arg_min(if(buys, q.ask1_price, q.bid1_price), q.ts) FILTER (q.ts <= s.ts + INTERVAL 30 SECONDS) AS paid,
        arg_min(if(buys, q.bid1_price, q.ask1_price), q.ts) FILTER (q.ts >= s.ts + INTERVAL 60 SECONDS) AS got
    FROM (SELECT *, predicted_direction = 'UP' AS buys FROM stored_signals) s LEFT JOIN quotes q
        ON q.instrument_token = s.instrument_token AND {utc_date("q.ts")} = {utc_date("s.ts")} AND q.ts >= s.ts
    GROUP BY ALL
),
lots AS (
    SELECT instrument_token AS token, dump_date, arg_max_null(lot_size, listing_id) AS lot_size
    FROM instrument_dump GROUP BY ALL
)
SELECT ts, instrument_token || '-' || epoch_us(ts) AS trade_id, instrument_token, trading_symbol,
    if(buys, 'BUY', 'SELL') AS action, coalesce(lot_size, 1) AS quantity, coalesce(paid, 0) AS entry_price,
    if(paid IS NULL, 0, coalesce(got, 0)) AS exit_price,
    coalesce(if(buys, got - paid, paid - got) * quantity, 0) AS pnl,
    CASE WHEN paid IS NULL THEN 'CANCELLED' WHEN got IS NULL THEN 'OPEN' ELSE 'CLOSED' END AS status,
    confidence AS signal_confidence, model_name
FROM filled LEFT JOIN lots ON token = instrument_token AND dump_date = {utc_date("ts")}
"""

DAILY_PROFITS = f"""
WITH equities AS (SELECT *, sum(pnl) OVER (PARTITION BY model_name ORDER BY ts) AS equity FROM ({PAPER_TRADES})),
peaks AS (SELECT *, greatest(max(equity) OVER (PARTITION BY model_name ORDER BY ts), 0) AS peak FROM equities)
SELECT {utc_date("ts")} AS trade_date, model_name, count(*) FILTER (status = 'CLOSED') AS closed_trades,
    count(*) FILTER (status = 'OPEN') AS open_trades, count(*) FILTER (status = 'CANCELLED') AS cancelled_trades,
    count(*) FILTER (pnl > 0) AS winners, sum(pnl) AS day_pnl, arg_max(equity, ts) AS cumulative_pnl,
    max(peak - equity) AS max_drawdown
FROM peaks GROUP BY ALL
"""
