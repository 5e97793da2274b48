"""Schema definitions for the input tables and the store tables."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Instrument type codes used by the broker.
CALL, PUT, INDEX = "CE", "PE", "INDEX"

# A tick's event time is the first non-null of its exchange timestamp, last trade time and arrival time.
EVENT_TIME_COLUMNS = ("exchange_timestamp", "last_trade_time", "received_at")

# Model input features, in the order that feature tables store them and saved models index them.
FEATURE_COLUMNS = [
    "bid_ask_spread",
    "mid_price",
    "order_book_imbalance",
    "depth_imbalance_l3",
    "price_change_1s",
    "price_change_5s",
    "price_change_30s",
    "vwap_deviation",
    "volume_rate",
    "buy_sell_ratio",
    "oi_change_rate",
    "high_30s",
    "low_30s",
    "range_30s",
    "rsi_14",
    "bb_upper",
    "bb_lower",
    "bb_width",
    "iv_approx",
    "pcr_oi",
    "atm_distance_pct",
]

_TRADING_FIELDS = [
    StructField("last_price", DoubleType()),
    StructField("last_quantity", LongType()),
    StructField("average_price", DoubleType()),
    StructField("volume", LongType()),
    StructField("buy_quantity", LongType()),
    StructField("sell_quantity", LongType()),
]
_OHLC_FIELDS = [
    StructField(name, DoubleType()) for name in ("open", "high", "low", "close")
]
_BOOK_SIDE_TYPE = ArrayType(
    StructType(
        [StructField("price", DoubleType()), StructField("quantity", LongType())]
    )
)

# feed_ticks: raw nested ticks from the feed, including duplicates, late arrivals and corrections. Rows with the same
# tick_id are duplicates. Arrival order is (received_at, tick_id), and volume is cumulative for the day.
FEED_TICK_SCHEMA = StructType(
    [
        StructField("tick_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("instrument_token", LongType()),
        StructField("trading_symbol", StringType()),
        StructField("exchange_timestamp", TimestampType()),
        StructField("last_trade_time", TimestampType()),
        *_TRADING_FIELDS,
        StructField("ohlc", StructType(_OHLC_FIELDS)),
        StructField("change", DoubleType()),
        StructField("oi", LongType()),
        StructField("oi_day_high", LongType()),
        StructField("oi_day_low", LongType()),
        StructField(
            "depth",
            StructType(
                [
                    StructField("buy", _BOOK_SIDE_TYPE),
                    StructField("sell", _BOOK_SIDE_TYPE),
                ]
            ),
        ),
    ]
)

# feed_messages: raw text from a second connection. Each payload is expected to be a JSON array of nested ticks.
FEED_MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

# instrument_dump: the broker's daily instrument list. A row with a higher listing_id supersedes an earlier one.
INSTRUMENT_DUMP_SCHEMA = StructType(
    [
        StructField("listing_id", LongType()),
        StructField("dump_date", DateType()),
        StructField("instrument_token", LongType()),
        StructField("tradingsymbol", StringType()),
        StructField("instrument_type", StringType()),
        StructField("name", StringType()),
        StructField("expiry", StringType()),
        StructField("strike", DoubleType()),
        StructField("lot_size", LongType()),
        StructField("tick_size", DoubleType()),
    ]
)

# index_quotes: index prices requested from the broker on each connection.
INDEX_QUOTE_SCHEMA = StructType(
    [
        StructField("quote_id", LongType()),
        StructField("quoted_at", TimestampType()),
        StructField("name", StringType()),
        StructField("instrument_token", LongType()),
        StructField("last_price", DoubleType()),
    ]
)

# model_scores: price increase probabilities logged by trial models. A null version means that model was not loaded.
MODEL_SCORE_SCHEMA = StructType(
    [
        StructField("score_id", LongType()),
        StructField("logged_at", TimestampType()),
        StructField("ts", TimestampType()),
        StructField("trading_symbol", StringType()),
        StructField("instrument_token", LongType()),
        StructField("mid_price", DoubleType()),
        StructField("tree_version", StringType()),
        StructField("tree_prob", DoubleType()),
        StructField("sequence_version", StringType()),
        StructField("sequence_prob", DoubleType()),
    ]
)

# stored_ticks and the store's ticks table: flattened, with no nulls and one row per instrument and event time.
TICK_SCHEMA = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("instrument_token", LongType()),
        StructField("trading_symbol", StringType()),
        StructField("exchange", StringType()),
        *_TRADING_FIELDS,
        *_OHLC_FIELDS,
        StructField("change", DoubleType()),
        StructField("open_interest", LongType()),
        StructField("oi_day_high", LongType()),
        StructField("oi_day_low", LongType()),
        *(
            StructField(f"{side}{level}_{suffix}", data_type)
            for side in ("bid", "ask")
            for level in range(1, 6)
            for suffix, data_type in (("price", DoubleType()), ("qty", LongType()))
        ),
    ]
)

_INSTRUMENT_TIME_FIELDS = [
    StructField("ts", TimestampType()),
    StructField("instrument_token", LongType()),
    StructField("trading_symbol", StringType()),
]

# stored_features and the store's features table. Retried writes leave duplicates with the same ts and trading_symbol.
FEATURE_ROW_SCHEMA = StructType(
    [
        *_INSTRUMENT_TIME_FIELDS,
        *(StructField(name, DoubleType()) for name in FEATURE_COLUMNS),
    ]
)

# The live engine assigns the same ts to all ticks that arrive together, so its rows also include the receiver-assigned
# tick_id to distinguish and order them.
LIVE_FEATURE_ROW_SCHEMA = StructType(
    [StructField("tick_id", LongType()), *FEATURE_ROW_SCHEMA]
)
FEATURE_KEY = ["ts", "trading_symbol", "tick_id"]

# stored_signals and the store's signals table.
SIGNAL_SCHEMA = StructType(
    [
        *_INSTRUMENT_TIME_FIELDS,
        StructField("model_name", StringType()),
        StructField("model_version", StringType()),
        StructField("signal", StringType()),
        StructField("confidence", DoubleType()),
        StructField("predicted_direction", StringType()),
        StructField("predicted_magnitude", DoubleType()),
        StructField("features_snapshot", StringType()),
    ]
)

# The store's instruments table: a daily snapshot of the option universe, timestamped at that day's UTC midnight.
INSTRUMENT_SCHEMA = StructType(
    [
        *_INSTRUMENT_TIME_FIELDS,
        StructField("name", StringType()),
        StructField("expiry", DateType()),
        StructField("strike", DoubleType()),
        StructField("instrument_type", StringType()),
        StructField("exchange", StringType()),
        StructField("lot_size", LongType()),
        StructField("tick_size", DoubleType()),
    ]
)

# The store's paper_trades table.
PAPER_TRADE_SCHEMA = StructType(
    [
        StructField("ts", TimestampType()),
        StructField("trade_id", StringType()),
        StructField("instrument_token", LongType()),
        StructField("trading_symbol", StringType()),
        StructField("action", StringType()),
        StructField("quantity", LongType()),
        StructField("entry_price", DoubleType()),
        StructField("exit_price", DoubleType()),
        StructField("pnl", DoubleType()),
        StructField("status", StringType()),
        StructField("signal_confidence", DoubleType()),
        StructField("model_name", StringType()),
    ]
)

_VECTOR_TYPE = ArrayType(DoubleType())

# scope identifies a model within its training run. trading_symbol is set only for models trained on a single symbol.
_MODEL_FIELDS = [
    StructField("version", StringType()),
    StructField("saved_at", TimestampType()),
    StructField("scope", StringType()),
    StructField("trading_symbol", StringType()),
    StructField("feature_names", ArrayType(StringType())),
    StructField("scaler_mean", _VECTOR_TYPE),
    StructField("scaler_scale", _VECTOR_TYPE),
]

# Leaf nodes hold only a value. Split nodes compare one scaled feature to a threshold to pick the below or above child.
_TREE_NODE_SCHEMA = StructType(
    [
        StructField("feature", IntegerType()),
        StructField("threshold", DoubleType()),
        StructField("below", IntegerType()),
        StructField("above", IntegerType()),
        StructField("leaf", DoubleType()),
    ]
)

# tree_models: boosted trees, each a list of nodes with the root first.
TREE_MODEL_SCHEMA = StructType(
    [
        *_MODEL_FIELDS,
        StructField("importance", _VECTOR_TYPE),
        StructField("trees", ArrayType(ArrayType(_TREE_NODE_SCHEMA))),
    ]
)

_LSTM_LAYER_SCHEMA = StructType(
    [
        StructField("w_input", ArrayType(_VECTOR_TYPE)),
        StructField("w_hidden", ArrayType(_VECTOR_TYPE)),
        StructField("bias", _VECTOR_TYPE),
    ]
)

# sequence_models: LSTM models set layers. Mean-pooled models set spans, their trailing window sizes in steps.
SEQUENCE_MODEL_SCHEMA = StructType(
    [
        *_MODEL_FIELDS,
        StructField("sequence_steps", IntegerType()),
        StructField("layers", ArrayType(_LSTM_LAYER_SCHEMA)),
        StructField("spans", ArrayType(IntegerType())),
        StructField("out_weight", _VECTOR_TYPE),
        StructField("out_bias", DoubleType()),
    ]
)
