"""A small synthetic market dataset with the data quality issues found in real feeds.

Timestamps lie on a coarse grid to produce ties and rows that fall exactly on window boundaries. One session crosses
UTC midnight, and one option has a burst of ticks that exceeds its history length.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.schemas import FEATURE_COLUMNS

OPEN = datetime(2025, 3, 12, 3, 45, tzinfo=UTC)
SESSION_STARTS = [
    OPEN,
    datetime(2025, 3, 12, 23, 58, tzinfo=UTC),
    datetime(2025, 3, 14, 5, 58, tzinfo=UTC),
]
DAYS = [date(2025, 3, 12), date(2025, 3, 13), date(2025, 3, 14)]
HOT_TOKEN = 5_000_000_101

TABLE_SCHEMAS = {
    "feed_ticks": schemas.FEED_TICK_SCHEMA,
    "feed_messages": schemas.FEED_MESSAGE_SCHEMA,
    "instrument_dump": schemas.INSTRUMENT_DUMP_SCHEMA,
    "index_quotes": schemas.INDEX_QUOTE_SCHEMA,
    "stored_ticks": schemas.TICK_SCHEMA,
    "stored_features": schemas.FEATURE_ROW_SCHEMA,
    "stored_signals": schemas.SIGNAL_SCHEMA,
    "model_scores": schemas.MODEL_SCORE_SCHEMA,
    "tree_models": schemas.TREE_MODEL_SCHEMA,
    "sequence_models": schemas.SEQUENCE_MODEL_SCHEMA,
}

# Edge cases for stored rows: two symbols share a token, one symbol has two tokens, and one symbol is non-ASCII.
_STORED_INSTRUMENTS = [(HOT_TOKEN, "ACE100CE")] * 3 + [
    (104, "ACE100CE"),
    (102, "ACE100PE"),
    (102, "ÄCE100PE"),
    (0, "0"),
]


def seconds_after_open(seconds: float) -> datetime:
    return OPEN + timedelta(seconds=seconds)


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, rows: list[dict], schema: StructType) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def make_stored_tick(ts: datetime, token: int, symbol: str, price: float) -> dict:
    instrument = {
        "instrument_token": token,
        "trading_symbol": symbol,
        "exchange": "NFO",
    }
    # The order book is one-sided (no bid) for the last 40 seconds of every two minutes.
    book = {
        "bid1_price": max(price - 0.05, 0.0) * (ts.timestamp() % 120 < 80),
        "ask1_price": price + 0.05,
    }
    return (
        dict.fromkeys(schemas.TICK_SCHEMA.names, 0)
        | instrument
        | book
        | {"ts": ts, "received_at": ts, "last_price": price}
    )


class DirtyMarketData:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.numbers = np.random.default_rng(seed)
        self.ids = count(1)

    def tables(self) -> dict[str, list[dict]]:
        return {name: getattr(self, name)() for name in TABLE_SCHEMAS}

    def _mostly(self, value, *edge_cases):
        return value if self.random.random() < 0.88 else self.random.choice(edge_cases)

    def _moment(self) -> datetime:
        return self.random.choice(SESSION_STARTS) + timedelta(
            seconds=self.random.randrange(480) / 2
        )

    def _id(self) -> int:
        """Return a unique, non-monotonic ID."""
        return next(self.ids) * 7919 % 100_003

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 12)
        return self.random.sample(rows, len(rows))

    def _book_side(self, price: float, step: float) -> list[dict] | None:
        levels = [
            {
                "price": self._mostly(round(price + step * level, 2), 0.0, None),
                "quantity": self._mostly(self.random.randrange(500), 0, None),
            }
            for level in range(1, self._mostly(6, 1, 3, 9))
        ]
        return self._mostly(levels, None, [None, *levels])

    def _nested_tick(self, token: int | None, ts: datetime) -> dict:
        price = (
            self.random.randrange(380, 421) / 4
            if token in (100, 200)
            else self.random.randrange(1, 120) * 0.05
        )
        book = {
            "buy": self._book_side(price, -0.05),
            "sell": self._book_side(price, 0.05),
        }
        return {
            "instrument_token": token,
            "trading_symbol": self._mostly(None, "", " own ", "ÖWN"),
            "last_price": self._mostly(price, 0.0, None),
            "volume": self._mostly(int(ts.timestamp() % 86_400) * 25, None, 0),
            "buy_quantity": self._mostly(self.random.randrange(900), None, 0),
            "sell_quantity": self._mostly(self.random.randrange(900), None, 0),
            "ohlc": self._mostly(
                {"open": 1.0, "high": price, "low": None, "close": 2.5}, None
            ),
            "oi": self._mostly(self.random.randrange(1, 5000), None, 0),
            "depth": self._mostly(book, None),
        }

    def _token(self) -> int | None:
        return self.random.choice(
            [
                100,
                100,
                200,
                HOT_TOKEN,
                HOT_TOKEN,
                102,
                103,
                104,
                105,
                106,
                107,
                201,
                999,
                0,
                None,
            ]
        )

    def feed_ticks(self) -> list[dict]:
        keys = [(self._token(), self._moment()) for _ in range(900)]
        keys += [
            (HOT_TOKEN, seconds_after_open(100 + step / 50)) for step in range(700)
        ]
        keys += self.random.choices(keys, k=120)
        ticks = []
        for token, ts in keys:
            delay = self._mostly(
                self.random.choice([0, 0.5, 1]), -1, 4, 10, 10.000001, 300, 172_800
            )
            delay = 1 if delay > 300 and ts > SESSION_STARTS[1] else delay
            timestamps = {
                "exchange_timestamp": self._mostly(ts, None),
                "last_trade_time": self._mostly(ts, None),
            }
            ingest_metadata = {
                "tick_id": self._id(),
                "received_at": ts + timedelta(seconds=delay),
            }
            ticks.append(self._nested_tick(token, ts) | timestamps | ingest_metadata)
        return self._with_copies(ticks)

    def feed_messages(self) -> list[dict]:
        def make_payload_tick() -> dict:
            ts = self._moment()
            epochs = [
                ts.timestamp(),
                int(ts.timestamp()),
                int(ts.timestamp()) * 10**9 + 123_456_999,
                0,
                None,
            ]
            timestamps = {
                name: self.random.choice(epochs)
                for name in ("exchange_timestamp", "last_trade_time")
            }
            fields = (
                self._nested_tick(self._token(), ts)
                | timestamps
                | {"mode": {"unknown": [1]}}
            )
            return {
                name: value
                for name, value in fields.items()
                if self._mostly(True, False)
            }

        arrays = ([make_payload_tick() for _ in range(i % 5)] for i in range(80))
        payloads = [json.dumps(array, indent=self._mostly(None, 1)) for array in arrays]
        payloads += [
            None,
            "",
            " ",
            "ping",
            "null",
            '{"type": "notice"}',
            payloads[1][:-9],
            f"{payloads[2]} x",
        ]
        payloads += [" [ {} ] "]
        messages = [
            {"message_id": self._id(), "received_at": self._moment(), "payload": text}
            for text in payloads
        ]
        return self._with_copies(messages)

    def instrument_dump(self) -> list[dict]:
        rows = []
        for day in DAYS:
            expiring = ("ACE95CE", "CE", "ACE", "2025-03-12", 95)
            successor = ("ACE99PE", "PE", "ACE", "2025-03-20", 99)
            reused_token_contract = expiring if day == DAYS[0] else successor
            listings = [
                (100, "ACE INDEX", "INDEX", "ACE", "", 0),
                (200, "PEACE INDEX", "INDEX", "PEACE", "", 0),
                (HOT_TOKEN, "MISPRINT", "PE", "PEACE", "2025-03-13", 1),
                (HOT_TOKEN, "ACE100CE", "CE", "ACE", "2025-03-20", 100),
                (102, "ACE100PE", "PE", "ACE", "2025-03-13", 100),
                (103, *reused_token_contract),
                (104, "ACE100CE", "CE", "ACE", "2025-03-20", 100),
                (105, "NAMELESS", "CE", None, "2025-03-20", 100),
                (106, "ACE101PE", "PE", "ACE", "2025-02-30", 101),
                (107, "ACEFUT", "FUT", "ACE", "2025-03-14", 0),
                (108, "LONELYFUT", "FUT", "LONELY", "2025-03-14", 0),
            ]
            listings += [(201, "PEACE102PE", "PE", "PEACE", "2025-03-27", 102)] * (
                day != DAYS[1]
            )
            for token in self.random.choices(range(1000, 1700), k=500):
                expiry = self.random.choice(["2025-03-13", "2025-03-20", "2025-03-27"])
                expiry = self._mostly(
                    expiry,
                    None,
                    "",
                    "n/a",
                    "2025-3-20",
                    "0000-01-01",
                    "2025-03-20\n",
                    " 2025-03-20",
                )
                name = self._mostly(["ACE", "PEACE"][token % 2], "ace", "ACE ", None)
                strike = self._mostly(85 + token % 31, None)
                symbol = self._mostly(f"S{token}", "REUSED")
                option_type = self.random.choice(["CE", "PE"])
                listings.append((token, symbol, option_type, name, expiry, strike))
            for listing in listings:
                sizes = self._mostly(25, None, 50), self._mostly(0.1, None)
                rows.append(
                    dict(
                        zip(
                            schemas.INSTRUMENT_DUMP_SCHEMA.names,
                            (len(rows), day, *listing, *sizes),
                        )
                    )
                )
        return self.random.sample(rows, len(rows))

    def index_quotes(self) -> list[dict]:
        quotes = [
            (0, "ACE", 90.0),
            (0, "ACE", 100.5),
            (1, "ACE", None),
            (0, "PEACE", 0.0),
            (86_400, "ACE", 500.0),
        ]
        return [
            dict(
                zip(
                    schemas.INDEX_QUOTE_SCHEMA.names,
                    (
                        quote_id,
                        seconds_after_open(offset_seconds),
                        name,
                        100 * len(name),
                        price,
                    ),
                )
            )
            for quote_id, (offset_seconds, name, price) in enumerate(quotes)
        ]

    def stored_ticks(self) -> list[dict]:
        keys = [
            (self._moment(), *self.random.choice(_STORED_INSTRUMENTS))
            for _ in range(260)
        ]
        keys += [
            (ts, 104, symbol) for ts, token, symbol in keys[:80] if token == HOT_TOKEN
        ]
        prices = (
            self._mostly(self.random.randrange(990, 1012) / 10, 0.0) for _ in keys
        )
        return list(
            {
                key[:2]: make_stored_tick(*key, price)
                for key, price in zip(keys, prices)
            }.values()
        )

    def _scored_moment(self) -> dict:
        token, symbol = self.random.choice(_STORED_INSTRUMENTS)
        mid_price = self._mostly(100.0, 0.0, None, -1.0)
        row = {
            "ts": self._moment(),
            "instrument_token": self._mostly(token, None),
            "trading_symbol": symbol,
        }
        return row | {"mid_price": mid_price}

    def stored_features(self) -> list[dict]:
        rows = {}
        for _ in range(900):
            row = (
                dict(
                    zip(
                        FEATURE_COLUMNS,
                        self.numbers.normal(size=len(FEATURE_COLUMNS)).round(1),
                    )
                )
                | self._scored_moment()
            )
            row["pcr_oi"] = 0.7
            column_to_corrupt = self.random.choice(FEATURE_COLUMNS)
            row[column_to_corrupt] = self._mostly(
                row[column_to_corrupt], None, np.nan, np.inf, -np.inf
            )
            rows[row["ts"], row["trading_symbol"]] = row
        return self._with_copies(list(rows.values()))

    def stored_signals(self) -> list[dict]:
        signals = {}
        for _ in range(120):
            ts, (token, symbol) = self._moment(), self.random.choice(
                _STORED_INSTRUMENTS
            )
            signal_fields = (
                self.random.choice(["tree", "ensemble"]),
                "v1",
                self.random.choice(["BUY_CE", "BUY_PE"]),
            )
            values = (
                ts,
                token,
                symbol,
                *signal_fields,
                self.random.random(),
                "UP",
                0.0,
                "{}",
            )
            signals[ts, token] = dict(zip(schemas.SIGNAL_SCHEMA.names, values))
        return self._with_copies(list(signals.values()))

    def model_scores(self) -> list[dict]:
        scores = []
        for _ in range(900):
            score = self._scored_moment() | {"score_id": self._id()}
            score["logged_at"] = score["ts"] + timedelta(
                seconds=self._mostly(0, 5, 45, -45)
            )
            for model_type in ("tree", "sequence"):
                score[f"{model_type}_version"] = self.random.choice(["v1", "v2", None])
                score[f"{model_type}_prob"] = self._mostly(
                    self.random.randrange(0, 101, 5) / 100, None, self.random.random()
                )
            scores.append(score)
        return self._with_copies(scores)

    def _saved(self, version: str, saved_at: datetime) -> dict:
        scaler = {
            "scaler_mean": self.numbers.choice([0, 0.5], len(FEATURE_COLUMNS)),
            "scaler_scale": [2.0] * len(FEATURE_COLUMNS),
        }
        return {"version": version, "saved_at": saved_at, **scaler}

    def _tree(self, depth: int) -> list[dict]:
        nodes = []

        def build_subtree(remaining_depth: int) -> int:
            node_index = len(nodes)
            nodes.append({"leaf": self.random.gauss(0, 0.8)})
            if remaining_depth and self._mostly(True, False):
                split = {
                    "feature": self.random.randrange(len(FEATURE_COLUMNS)),
                    "threshold": self.random.choice([0.0, 0.25]),
                }
                nodes[node_index] = split | {
                    "above": build_subtree(remaining_depth - 1),
                    "below": build_subtree(remaining_depth - 1),
                }
            return node_index

        build_subtree(depth)
        return nodes

    def tree_models(self) -> list[dict]:
        versions = [
            ("t1", seconds_after_open(30)),
            ("t3", seconds_after_open(105)),
            ("t2", seconds_after_open(105)),
            ("t0", SESSION_STARTS[2] + timedelta(minutes=1)),
        ]
        return [
            self._saved(*version_info)
            | {"importance": self.numbers.integers(4, size=len(FEATURE_COLUMNS)) / 4}
            | {"trees": [self._tree(depth) for depth in (0, 2, 3, 6, 9)]}
            for version_info in versions
        ]

    def sequence_models(self) -> list[dict]:
        def make_layer(input_size: int, hidden_size: int = 3) -> dict:
            shapes = {
                "w_input": (4 * hidden_size, input_size),
                "w_hidden": (4 * hidden_size, hidden_size),
                "bias": 4 * hidden_size,
            }
            return {
                name: self.numbers.normal(size=shape).tolist()
                for name, shape in shapes.items()
            }

        output_layer = {"out_weight": [6.0, -5.0, 4.0], "out_bias": 0.1}
        versions = [
            ("s1", seconds_after_open(150)),
            ("s0", SESSION_STARTS[1] + timedelta(minutes=2)),
        ]
        return [
            self._saved(*version_info)
            | output_layer
            | {"layers": [make_layer(len(FEATURE_COLUMNS)), make_layer(3)]}
            for version_info in versions
        ]


def make_learnable_history(
    rows_per_symbol: dict[str, int], seed: int = 0, interval_seconds: float = 1.0
) -> dict[str, list[dict]]:
    """Generate feature rows per symbol, plus ticks a minute later whose price tracks the slowly drifting book imbalance."""
    rng = np.random.default_rng(seed)
    features, ticks = [], []
    for token, (symbol, num_rows) in enumerate(rows_per_symbol.items(), start=1):
        for step in range(num_rows):
            imbalance = np.sin(step / 6) + rng.normal(scale=0.1)
            row = dict(zip(FEATURE_COLUMNS, rng.normal(size=len(FEATURE_COLUMNS))))
            row |= {"order_book_imbalance": imbalance, "mid_price": 100.0}
            features.append(
                row
                | {
                    "ts": seconds_after_open(step * interval_seconds),
                    "instrument_token": token,
                    "trading_symbol": symbol,
                }
            )
            price = 100 + imbalance + rng.normal(scale=0.3)
            ticks.append(
                make_stored_tick(
                    seconds_after_open(step * interval_seconds + 60),
                    token,
                    symbol,
                    price,
                )
            )
    return {"stored_features": features, "stored_ticks": ticks}
