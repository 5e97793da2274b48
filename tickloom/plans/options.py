"""Option analytics on the feed: open interest, spot, moneyness, Black-Scholes values and implied volatility.

Every job reads ``feed_ticks``, keeps the latest version of each tick, and joins it to ``instrument_dump``.
Options are matched to their index and to each other by the exact ``name`` of their underlying.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import utc_date
from tickloom.operators.timelines import (
    SliceConfig,
    plan_slices,
    partition_by_segment,
    with_segments,
)
from tickloom.schemas import (
    CALL,
    EVENT_TIME_COLUMNS,
    FEED_TICK_SCHEMA,
    INDEX,
    INSTRUMENT_DUMP_SCHEMA,
    PUT,
)
from tickloom.settings import DEFAULT_SETTINGS, Settings
from tickloom.sources.instruments import (
    get_active_options,
    nearest_strike_index,
    build_strike_ladders,
    join_instrument_master,
)
from tickloom.sources.storage import prepare_checkpoint_dir
from tickloom.sources.ticks import get_latest_tick_versions

SYMBOL_KEY = ["trading_symbol", "name", "instrument_type"]
DAYS_PER_YEAR = 365

# Neither Spark nor numpy has erf. These are the coefficients, highest power first, of Hart's rational approximation
# of the normal tail ("Computer Approximations", 1968, no. 5666); its absolute error is near double precision.
NORMAL_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
NORMAL_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
NORMAL_TAIL_CUTOFF = 40.0


def get_market_state_ticks(ticks: DataFrame, *partition_cols: Column) -> DataFrame:
    """Return the listed ticks with each option's latest non-zero open interest and each index's latest price.

    These form a snapshot of the market state, which can be prepended to later ticks in place of the full history.
    """
    instrument_type = F.col("instrument_type")
    latest_first = Window.partitionBy(*SYMBOL_KEY, *partition_cols).orderBy(
        F.desc("ts"), F.desc("tick_id")
    )
    return (
        ticks.where(
            F.col("name").isNotNull()
            & (
                (instrument_type == INDEX)
                | (instrument_type.isin(CALL, PUT) & (F.col("oi") != 0))
            )
        )
        .withColumn("recency", F.row_number().over(latest_first))
        .where(F.col("recency") == 1)
        .select(*SYMBOL_KEY, "ts", "tick_id", "last_price", "oi")
    )


def with_market_state(
    ticks: DataFrame, slices: SliceConfig, counted: DataFrame | None = None
) -> DataFrame:
    """Add the underlying's market state as of each listed tick, ordered by ``ts``, then ``tick_id``.

    ``spot``, ``spot_ts`` and ``spot_tick_id`` describe the latest index tick. ``put_oi`` and ``call_oi`` sum the latest
    open interest of every option, computed as a running sum of per-option changes; ``pcr_oi`` is their ratio.

    Skewed underlyings are split by ``with_segments``, so a large table is checkpointed unless ``counted`` is given.
    """
    instrument_type = F.col("instrument_type")
    has_name = F.col("name").isNotNull()
    is_tick = F.col("ts").isNotNull()
    segmented = with_segments(ticks, ["name"], 0, slices, counted).where(
        ~F.col("borrowed")
    )
    rows = segmented.withColumns(
        {
            "reported_oi": F.when(
                has_name & instrument_type.isin(CALL, PUT) & (F.col("oi") != 0),
                F.col("oi"),
            ),
            "index_tick": F.when(
                has_name & (instrument_type == INDEX),
                F.struct("ts", "tick_id", "last_price"),
            ),
            "opening_put_oi": F.lit(0),
            "opening_call_oi": F.lit(0),
        }
    )
    partition_cols = ["name"]
    if slices.width is not None:
        partition_cols.append("segment")
        rows = rows.unionByName(
            _build_segment_seed_rows(rows), allowMissingColumns=True
        )

    symbol_window = Window.partitionBy(*SYMBOL_KEY, *partition_cols[1:]).orderBy(
        "ts", "tick_id"
    )
    previous_oi = F.last("reported_oi", ignorenulls=True).over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy("ts", "tick_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    put_change = F.coalesce(
        F.when(instrument_type == PUT, F.col("oi_change")), "opening_put_oi"
    )
    call_change = F.coalesce(
        F.when(instrument_type == CALL, F.col("oi_change")), "opening_call_oi"
    )
    return (
        rows.repartition(slices.tasks, *partition_cols)
        .withColumn(
            "oi_change",
            F.when(is_tick, F.col("reported_oi") - F.coalesce(previous_oi, F.lit(0))),
        )
        .withColumns(
            {
                "put_oi": F.sum(put_change).over(running_window),
                "call_oi": F.sum(call_change).over(running_window),
                "index_tick": F.last("index_tick", ignorenulls=True).over(
                    running_window
                ),
            }
        )
        .where(is_tick)
        .select(
            *ticks.columns,
            F.col("index_tick.last_price").alias("spot"),
            F.col("index_tick.ts").alias("spot_ts"),
            F.col("index_tick.tick_id").alias("spot_tick_id"),
            "put_oi",
            "call_oi",
            F.when(F.col("call_oi") > 0, F.col("put_oi") / F.col("call_oi"))
            .otherwise(1.0)
            .alias("pcr_oi"),
        )
    )


def _build_segment_seed_rows(rows: DataFrame) -> DataFrame:
    """Build seed rows that carry state over from earlier segments. Their ``ts`` is null, so they sort first.

    There are few underlyings, so they must be split into time segments for parallelism. Each segment gets one row with
    the open interest totals and the spot, plus one row per option that reports in it, holding the baseline open
    interest for that option's first change.
    """
    closing_oi = F.max_by(
        "reported_oi",
        F.when(F.col("reported_oi").isNotNull(), F.struct("ts", "tick_id")),
    )
    symbol_history = (
        Window.partitionBy(SYMBOL_KEY)
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prepare_checkpoint_dir(rows.sparkSession)
    symbol_states = (
        rows.where(F.col("name").isNotNull())
        .groupBy(*SYMBOL_KEY, "segment")
        .agg(closing_oi.alias("closing_oi"), F.max("index_tick").alias("index_tick"))
        .withColumn(
            "reported_oi", F.last("closing_oi", ignorenulls=True).over(symbol_history)
        )
        .checkpoint()
    )

    instrument_type = F.col("instrument_type")
    oi_change = F.col("closing_oi") - F.coalesce("reported_oi", F.lit(0))
    underlying_history = (
        Window.partitionBy("name")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    underlying_seeds = (
        symbol_states.groupBy("name", "segment")
        .agg(
            F.max("index_tick").alias("index_tick"),
            F.sum(F.when(instrument_type == PUT, oi_change)).alias("put_change"),
            F.sum(F.when(instrument_type == CALL, oi_change)).alias("call_change"),
        )
        .select(
            "name",
            "segment",
            F.max("index_tick").over(underlying_history).alias("index_tick"),
            F.sum("put_change").over(underlying_history).alias("opening_put_oi"),
            F.sum("call_change").over(underlying_history).alias("opening_call_oi"),
        )
    )
    option_seeds = symbol_states.dropna(subset=["closing_oi", "reported_oi"]).select(
        *SYMBOL_KEY, "segment", "reported_oi"
    )
    return underlying_seeds.unionByName(option_seeds, allowMissingColumns=True)


def with_moneyness(ticks: DataFrame) -> DataFrame:
    """Add ``years_to_expiry`` and two distances from the strike to ticks that already have a ``spot`` column.

    ``spot_distance_pct`` compares the index price with the strike. ``atm_distance_pct`` compares the option's own price
    with the strike, which is the definition the models are trained on. Both are fractions, not percentages.
    """
    spot = F.col("spot")
    strike = F.col("strike")
    is_option = F.col("instrument_type").isin(CALL, PUT)
    days_to_expiry = F.datediff("expiry", utc_date("ts"))
    has_valid_inputs = is_option & (spot > 0) & (strike > 0)
    return ticks.withColumns(
        {
            "years_to_expiry": F.when(
                is_option & (days_to_expiry > 0), days_to_expiry / DAYS_PER_YEAR
            ),
            "atm_distance_pct": F.when(
                has_valid_inputs, F.abs(F.col("last_price") - strike) / strike
            ).otherwise(0.0),
            "spot_distance_pct": F.when(
                has_valid_inputs, F.abs(spot - strike) / spot
            ).otherwise(0.0),
        }
    )


def option_ticks(feed: DataFrame, dump: DataFrame) -> DataFrame:
    """Return the latest version of each option tick, enriched with instrument details, as-of spot and moneyness."""
    slices = plan_slices(feed, time=F.coalesce(*EVENT_TIME_COLUMNS))
    ticks = (
        join_instrument_master(
            get_latest_tick_versions(feed), dump, slices, counted=feed
        )
        .where(F.col("instrument_type").isin(CALL, PUT, INDEX))
        .select(
            *SYMBOL_KEY,
            "instrument_token",
            "ts",
            "tick_id",
            "last_price",
            "oi",
            "strike",
            "expiry",
        )
    )
    return with_moneyness(
        with_market_state(ticks, slices).where(F.col("instrument_type") != INDEX)
    )


def with_implied_volatility(ticks: DataFrame, settings: Settings) -> DataFrame:
    """Add ``iv_approx`` to ticks with moneyness columns; 0 if no volatility in the allowed range matches the price.

    By put-call parity, a call and a put with the same strike have the same time value, equal to the price of whichever
    is out of the money, so one equation covers both. It is solved per Arrow batch using Newton's method on the
    logarithm of that value, falling back to bisection whenever a step would leave the bracket.
    """
    min_vol = settings.min_volatility
    max_vol = settings.max_volatility

    def cdf(x: np.ndarray) -> np.ndarray:
        abs_x = np.minimum(np.abs(x), NORMAL_TAIL_CUTOFF)
        tail = (
            np.exp(abs_x**2 / -2)
            * np.polyval(NORMAL_TAIL_NUMERATOR, abs_x)
            / np.polyval(NORMAL_TAIL_DENOMINATOR, abs_x)
        )
        return np.where(x > 0, 1 - tail, tail)

    @F.pandas_udf("double")
    def solve(
        time_value: pd.Series,
        spot: pd.Series,
        discounted_strike: pd.Series,
        years: pd.Series,
    ) -> pd.Series:
        inputs = np.array(
            [
                time_value,
                np.minimum(spot, discounted_strike),
                np.maximum(spot, discounted_strike),
                years,
            ]
        )
        is_finite = np.isfinite(inputs).all(axis=0)
        target, otm_spot, otm_strike, years = inputs[:, is_finite]

        def value_and_vega(
            volatility: np.ndarray | float, rows: np.ndarray | slice
        ) -> tuple[np.ndarray, np.ndarray]:
            total_vol = volatility * np.sqrt(years[rows])
            d1 = np.log(otm_spot[rows] / otm_strike[rows]) / total_vol + total_vol / 2
            vega = otm_spot[rows] * np.sqrt(years[rows] / math.tau) * np.exp(d1**2 / -2)
            return (
                otm_spot[rows] * cdf(d1) - otm_strike[rows] * cdf(d1 - total_vol),
                vega,
            )

        below_min_by = value_and_vega(min_vol, slice(None))[0] - target
        above_max_by = target - value_and_vega(max_vol, slice(None))[0]
        volatility = np.select(
            [below_min_by >= 0, above_max_by >= 0],
            [min_vol, max_vol],
            math.sqrt(min_vol * max_vol),
        )
        low = np.full_like(volatility, min_vol)
        high = np.full_like(volatility, max_vol)
        active_idx = np.flatnonzero((below_min_by < 0) & (above_max_by < 0))
        for _ in range(100):
            if not active_idx.size:
                break
            guess = volatility[active_idx]
            value, vega = value_and_vega(guess, active_idx)
            low[active_idx] = lower = np.where(
                value < target[active_idx], guess, low[active_idx]
            )
            high[active_idx] = upper = np.where(
                value < target[active_idx], high[active_idx], guess
            )
            with np.errstate(all="ignore"):
                newton_vol = guess + np.log(target[active_idx] / value) * value / vega
            volatility[active_idx] = np.where(
                (lower <= newton_vol) & (newton_vol <= upper),
                newton_vol,
                (lower + upper) / 2,
            )
            active_idx = active_idx[np.abs(volatility[active_idx] - guess) > 1e-12]

        implied_vol = np.zeros(len(is_finite))
        implied_vol[is_finite] = np.where(
            np.maximum(below_min_by, above_max_by) <= settings.price_tolerance,
            volatility,
            0.0,
        )
        return pd.Series(implied_vol)

    price = F.col("last_price")
    spot = F.col("spot")
    strike = F.col("strike")
    years = F.col("years_to_expiry")
    payoff_sign = F.when(F.col("instrument_type") == CALL, 1.0).otherwise(-1.0)
    discounted_strike = strike * F.exp(-settings.interest_rate * years)
    time_value = price - F.greatest(
        payoff_sign * (spot - discounted_strike), F.lit(0.0)
    )
    is_solvable = (
        (price > 0)
        & (spot > 0)
        & (strike > 0)
        & (years > 0)
        & (price >= payoff_sign * (spot - strike))
    )
    return ticks.withColumn(
        "iv_approx",
        solve(F.when(is_solvable, time_value), spot, discounted_strike, years),
    )


def normal_cdf(x: Column) -> Column:
    """Compute the standard normal CDF. ``x`` is referenced many times, so pass a plain column, not an expression."""
    abs_x = F.least(F.abs(x), F.lit(NORMAL_TAIL_CUTOFF))
    numerator = denominator = F.lit(0.0)
    for coefficient in NORMAL_TAIL_NUMERATOR:
        numerator = numerator * abs_x + coefficient
    for coefficient in NORMAL_TAIL_DENOMINATOR:
        denominator = denominator * abs_x + coefficient
    tail = F.exp(abs_x * abs_x / -2) * numerator / denominator
    return F.when(x > 0, 1 - tail).when(x <= 0, tail)


def latest_open_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each option's latest non-zero open interest and its timestamp."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    ticks = join_instrument_master(
        get_latest_tick_versions(feed),
        dump,
        plan_slices(feed, time=F.coalesce(*EVENT_TIME_COLUMNS)),
        counted=feed,
    )

    options = ticks.where(F.col("instrument_type").isin(CALL, PUT))
    return get_market_state_ticks(options).select(
        "name", "instrument_type", "trading_symbol", "oi", "ts"
    )


def put_call_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the underlying's put-call open interest ratio as of every listed tick."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    slices = plan_slices(feed, time=F.coalesce(*EVENT_TIME_COLUMNS))
    ticks = (
        join_instrument_master(
            get_latest_tick_versions(feed), dump, slices, counted=feed
        )
        .where(F.col("name").isNotNull())
        .select(*SYMBOL_KEY, "instrument_token", "ts", "tick_id", "last_price", "oi")
    )
    return with_market_state(ticks, slices).select(
        "instrument_token", "ts", "name", "put_oi", "call_oi", "pcr_oi"
    )


def spot_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every option tick with the as-of price of its underlying index, with no staleness limit."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    return option_ticks(feed, dump).select(
        "instrument_token", "ts", "name", "last_price", "spot", "spot_ts"
    )


def option_moneyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each option tick's time to expiry and the relative distances of its price and spot from the strike."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    return option_ticks(feed, dump).select(
        "instrument_token",
        "ts",
        "instrument_type",
        "last_price",
        "strike",
        "spot",
        "years_to_expiry",
        "atm_distance_pct",
        "spot_distance_pct",
    )


def black_scholes_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each option tick's Black-Scholes value at 30% volatility, with its market price and intrinsic value."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )

    spot = F.col("spot")
    strike = F.col("strike")
    years = F.col("years_to_expiry")
    is_put = F.col("instrument_type") == PUT
    discounted_strike = strike * F.exp(-settings.interest_rate * years)
    total_vol = settings.assumed_volatility * F.sqrt(years)
    call_value = spot * normal_cdf(F.col("d1")) - discounted_strike * normal_cdf(
        F.col("d2")
    )
    return (
        option_ticks(feed, dump)
        .where((spot > 0) & (strike > 0) & (years > 0))
        .withColumn("d1", F.ln(spot / discounted_strike) / total_vol + total_vol / 2)
        .withColumn("d2", F.col("d1") - total_vol)
        .select(
            "instrument_token",
            "ts",
            "instrument_type",
            "last_price",
            (
                call_value + F.when(is_put, discounted_strike - spot).otherwise(0.0)
            ).alias("model_value"),
            F.greatest(
                F.when(is_put, strike - spot).otherwise(spot - strike), F.lit(0.0)
            ).alias("intrinsic_value"),
        )
    )


def implied_volatility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the Black-Scholes implied volatility of each option tick, or 0 if there is no solution."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    return with_implied_volatility(option_ticks(feed, dump), settings).select(
        "instrument_token",
        "ts",
        "instrument_type",
        "last_price",
        "strike",
        "spot",
        "years_to_expiry",
        "iv_approx",
        (F.col("iv_approx") > 0).alias("solved"),
    )


def volatility_surface(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate solved implied volatilities by day, underlying, expiry, strike and option type."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )

    # Unsolved ticks become null, which the aggregates ignore. Filtering first would make Spark evaluate the UDF twice.
    solved_iv = F.when(F.col("iv_approx") > 0, F.col("iv_approx"))
    return (
        with_implied_volatility(option_ticks(feed, dump), settings)
        .groupBy(
            utc_date("ts").alias("trade_date"),
            "name",
            "expiry",
            "strike",
            "instrument_type",
        )
        .agg(
            F.count(solved_iv).alias("solved_ticks"),
            F.avg(solved_iv).alias("mean_iv"),
            F.min(solved_iv).alias("min_iv"),
            F.max(solved_iv).alias("max_iv"),
            F.max_by(
                solved_iv,
                F.when(solved_iv.isNotNull(), F.struct("ts", "instrument_token")),
            ).alias("last_iv"),
        )
        .where(F.col("solved_ticks") > 0)
    )


def option_chain_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's closing option chain: the last price and open interest of the call and put at every strike."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    ticks = join_instrument_master(
        get_latest_tick_versions(feed),
        dump,
        plan_slices(feed, time=F.coalesce(*EVENT_TIME_COLUMNS)),
        counted=feed,
    )

    is_call = F.col("instrument_type") == CALL
    is_put = F.col("instrument_type") == PUT
    has_price = F.col("last_price") > 0
    has_oi = F.col("oi") != 0
    sort_key = F.struct("ts", "tick_id")
    return (
        ticks.where(is_call | is_put)
        .dropna(subset=["name", "expiry", "strike"])
        .groupBy(utc_date("ts").alias("trade_date"), "name", "expiry", "strike")
        .agg(
            F.max_by("last_price", F.when(is_call & has_price, sort_key)).alias(
                "call_price"
            ),
            F.max_by("oi", F.when(is_call & has_oi, sort_key)).alias("call_oi"),
            F.max_by("last_price", F.when(is_put & has_price, sort_key)).alias(
                "put_price"
            ),
            F.max_by("oi", F.when(is_put & has_oi, sort_key)).alias("put_oi"),
        )
    )


def atm_strike_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's first tick of the day and every tick that changes the nearest expiry's ATM strike."""
    feed = spark.read.schema(FEED_TICK_SCHEMA).parquet(f"{data_dir}/feed_ticks.parquet")
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    slices = plan_slices(feed, time=F.coalesce(*EVENT_TIME_COLUMNS))

    prepare_checkpoint_dir(spark)
    index_ticks = (
        join_instrument_master(
            get_latest_tick_versions(feed), dump, slices, counted=feed
        )
        .where(
            (F.col("instrument_type") == INDEX)
            & F.col("name").isNotNull()
            & (F.col("last_price") > 0)
        )
        .select(
            "instrument_token",
            "ts",
            "tick_id",
            "dump_date",
            "name",
            F.col("last_price").alias("spot"),
        )
        .checkpoint()
    )
    index_ticks = partition_by_segment(index_ticks, ["dump_date", "name"], 1, slices)

    # Trim the strike ladder to each segment's price range. Joining per segment keeps a skewed index distributed across
    # partitions and avoids copying the full ladder to every tick.
    segment_key = ["dump_date", "name", "segment"]
    ladders = (
        index_ticks.groupBy(segment_key)
        .agg(F.min("spot").alias("low"), F.max("spot").alias("high"))
        .join(build_strike_ladders(get_active_options(dump), 1), ["dump_date", "name"])
        .withColumns(
            {
                bound: nearest_strike_index(F.col("strikes"), F.col(bound))
                for bound in ("low", "high")
            }
        )
        .select(
            *segment_key,
            F.slice(
                "strikes", F.col("low") + 1, F.col("high") - F.col("low") + 1
            ).alias("strikes"),
        )
    )
    return (
        index_ticks.join(ladders, segment_key)
        .withColumn(
            "atm_strike",
            F.get("strikes", nearest_strike_index(F.col("strikes"), F.col("spot"))),
        )
        .withColumn(
            "previous_strike",
            F.lag("atm_strike").over(
                Window.partitionBy(segment_key).orderBy("ts", "tick_id")
            ),
        )
        .where(
            ~F.col("previous_strike").eqNullSafe(F.col("atm_strike"))
            & ~F.col("borrowed")
        )
        .select(
            "instrument_token",
            "ts",
            "dump_date",
            "name",
            "spot",
            "atm_strike",
            "previous_strike",
        )
    )
