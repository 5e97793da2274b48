"""Build the instrument master and the daily option universe: near-the-money strikes of the nearest expiries.

All jobs read the broker's daily ``instrument_dump``; those that need the spot price also read
``index_quotes``. Each day is processed independently, because the broker reuses the tokens of expired options.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import DAY, utc_date
from tickloom.operators.timelines import MAX_BROADCAST_ROWS, SliceConfig
from tickloom.schemas import (
    CALL,
    INDEX_QUOTE_SCHEMA,
    INSTRUMENT_SCHEMA,
    INSTRUMENT_DUMP_SCHEMA,
    PUT,
)
from tickloom.settings import DEFAULT_SETTINGS, Settings
from tickloom.sources.storage import (
    prepare_checkpoint_dir,
    replacing_days,
    create_scratch_dir,
)

# Exchange defaults for instruments with a missing lot size or tick size.
DEFAULT_LOT_SIZE, DEFAULT_TICK_SIZE = 1, 0.05

# Maximum number of tokens to salt. Any other token has under 0.01% of the ticks and is joined without salting.
MAX_SALTED_TOKENS = 10_000


def build_instrument_master(dump: DataFrame) -> DataFrame:
    """Deduplicate the dump to the latest typed row per day and token, with the original row count as ``listings``."""
    listing = F.struct(dump.drop("instrument_token", "dump_date").columns)
    raw_expiry = F.coalesce("line.expiry", F.lit(""))
    # A cast alone would also accept "2025-3-20", padding and a trailing time of day.
    expiry = F.when(
        raw_expiry.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        raw_expiry.try_cast("date"),
    )
    return (
        dump.groupBy("instrument_token", "dump_date")
        .agg(
            F.max_by(listing, "listing_id").alias("line"),
            F.count("*").alias("listings"),
        )
        .select(
            "dump_date",
            "instrument_token",
            F.col("line.tradingsymbol").alias("trading_symbol"),
            "line.name",
            "line.instrument_type",
            expiry.alias("expiry"),
            ((raw_expiry != "") & expiry.isNull()).alias("bad_expiry"),
            "line.strike",
            F.coalesce("line.lot_size", F.lit(DEFAULT_LOT_SIZE)).alias("lot_size"),
            F.coalesce("line.tick_size", F.lit(DEFAULT_TICK_SIZE)).alias("tick_size"),
            "listings",
            "line.listing_id",
        )
    )


def join_instrument_master(
    ticks: DataFrame,
    dump: DataFrame,
    slices: SliceConfig,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left join ticks to the instrument master on token and arrival date, flagging matches as ``listed``.

    ``trading_symbol`` comes from the master, falling back to the tick's own symbol and then to the token as a string.

    Most listed instruments have no ticks, so for a large feed the master is first filtered to the active tokens.
    Pass the raw rows behind ``ticks`` as ``counted`` if they are cheaper to scan for per-token counts.
    """
    join_keys = ["instrument_token", "dump_date"]
    can_broadcast = False
    if slices.width is not None:
        prepare_checkpoint_dir(ticks.sparkSession)
        active_tokens = (
            (ticks if counted is None else counted)
            .groupBy("instrument_token", utc_date("received_at").alias("dump_date"))
            .agg(F.ceil(F.count("*") / slices.segment_rows).alias("salts"))
            .checkpoint()
        )
        can_broadcast = active_tokens.count() <= MAX_BROADCAST_ROWS
        dump = dump.join(
            F.broadcast(active_tokens) if can_broadcast else active_tokens,
            join_keys,
            "semi",
        )

    dated_ticks = ticks.withColumn("dump_date", utc_date("received_at"))
    listings = build_instrument_master(dump).select(
        *join_keys,
        F.col("trading_symbol").alias("listed_symbol"),
        "name",
        "instrument_type",
        "strike",
        "expiry",
        "lot_size",
    )
    if slices.width is None:
        joined = dated_ticks.join(listings, join_keys, "left")
    elif can_broadcast:
        joined = dated_ticks.join(F.broadcast(listings), join_keys, "left")
    else:
        # This join needs a shuffle, so salt the hot keys to avoid skew, with one salt per segment of ticks.
        hot_keys = F.broadcast(
            active_tokens.orderBy(F.desc("salts"), *join_keys).limit(MAX_SALTED_TOKENS)
        )
        num_salts = F.coalesce("salts", F.lit(1))
        salted_ticks = dated_ticks.join(hot_keys, join_keys, "left").withColumn(
            "salt", F.pmod(F.xxhash64("ts", "received_at"), num_salts)
        )
        salted_listings = listings.join(hot_keys, join_keys, "left").withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined = salted_ticks.join(
            salted_listings.drop("salts"), [*join_keys, "salt"], "left"
        )

    symbol = F.coalesce(
        "listed_symbol", "trading_symbol", F.col("instrument_token").cast("string")
    )
    enriched = joined.withColumns(
        {"listed": F.col("listed_symbol").isNotNull(), "trading_symbol": symbol}
    )
    return enriched.drop("listed_symbol", "salts", "salt")


def get_active_options(dump: DataFrame) -> DataFrame:
    """Return the master's calls and puts that have an underlying and a strike and expire on or after the dump date."""
    return build_instrument_master(dump).filter(
        F.col("instrument_type").isin(CALL, PUT)
        & F.col("name").isNotNull()
        & F.col("strike").isNotNull()
        & (F.col("expiry") >= F.col("dump_date"))
    )


def build_strike_ladders(options: DataFrame, num_expiries: int) -> DataFrame:
    """Return the distinct ``strikes``, ascending, for the nearest ``num_expiries`` expiries per underlying and day.

    A ladder has one entry per listed strike, regardless of how many rows or tokens share it.
    """
    expiry_window = Window.partitionBy("dump_date", "name").orderBy("expiry")
    return (
        options.groupBy("dump_date", "name", "expiry")
        .agg(
            F.sort_array(F.collect_set("strike")).alias("strikes"),
            F.count("*").alias("options"),
        )
        .withColumn("expiry_rank", F.row_number().over(expiry_window))
        .filter(F.col("expiry_rank") <= num_expiries)
    )


def nearest_strike_index(strikes: Column, price: Column) -> Column:
    """Return the zero-based index of the strike nearest ``price`` in an ascending array; ties go to the lower strike.

    A binary search finds the insertion point of the price, then the strikes on either side of it are compared.
    """

    def search_step(index: Column, exponent: Column) -> Column:
        candidate = index + F.pow(2, exponent).cast("int")
        return F.when(F.get(strikes, candidate - 1) < price, candidate).otherwise(index)

    def select_nearest(index: Column) -> Column:
        lower = F.get(strikes, index - 1)
        upper = F.get(strikes, index)
        return F.when(
            lower.isNull() | (upper - price < price - lower), index
        ).otherwise(index - 1)

    exponents = F.sequence(F.ceil(F.log2(F.size(strikes))), F.lit(0), F.lit(-1))
    return F.when(
        price.isNotNull(), F.aggregate(exponents, F.lit(0), search_step, select_nearest)
    )


def get_daily_spot_prices(quotes: DataFrame) -> DataFrame:
    """Return the last quoted price per underlying and UTC day as ``spot``."""
    return (
        quotes.filter(F.col("last_price").isNotNull())
        .groupBy(utc_date("quoted_at").alias("dump_date"), "name")
        .agg(F.max_by("last_price", F.struct("quoted_at", "quote_id")).alias("spot"))
    )


def select_option_universe(
    dump: DataFrame, quotes: DataFrame, settings: Settings
) -> DataFrame:
    """Return the master rows in the option universe. If the spot is null or zero, centre on the middle strike."""
    options = get_active_options(dump)
    num_strikes = F.size("strikes")
    strikes_each_side = settings.strikes_each_side
    atm_index = nearest_strike_index(F.col("strikes"), F.col("spot"))
    centre_index = F.when(F.col("spot") != 0, atm_index).otherwise(
        (num_strikes / 2).cast("int")
    )
    strike_ranges = (
        build_strike_ladders(options, settings.expiries)
        .join(get_daily_spot_prices(quotes), ["dump_date", "name"], "left")
        .withColumn("centre", centre_index)
        .select(
            "dump_date",
            "name",
            "expiry",
            F.get(
                "strikes", F.greatest(F.col("centre") - strikes_each_side, F.lit(0))
            ).alias("lowest"),
            F.get(
                "strikes", F.least(F.col("centre") + strikes_each_side, num_strikes - 1)
            ).alias("highest"),
        )
    )
    return (
        options.join(strike_ranges, ["dump_date", "name", "expiry"])
        .filter(F.col("strike").between(F.col("lowest"), F.col("highest")))
        .drop("lowest", "highest")
    )


def instrument_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the broker's dumps as a typed instrument master, applying corrections and nulling invalid expiries."""
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    return build_instrument_master(dump).drop("listing_id")


def upcoming_expiries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the nearest option expiries (two by default) per underlying and day, with their strike ladders."""
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    return build_strike_ladders(get_active_options(dump), settings.expiries).select(
        "dump_date",
        "name",
        "expiry_rank",
        "expiry",
        F.datediff("expiry", "dump_date").alias("days_to_expiry"),
        "strikes",
        "options",
    )


def universe_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    day: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each day's option universe (by default, ten strikes either side of ATM for two expiries) and read it back.

    If ``day`` is given, only that day's snapshot is overwritten; otherwise every day in the dump is.
    """
    table = f"{store_dir or create_scratch_dir(spark, 'store')}/instruments"
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    quotes = spark.read.schema(INDEX_QUOTE_SCHEMA).parquet(
        f"{data_dir}/index_quotes.parquet"
    )
    if day is not None:
        dump = dump.filter(F.col("dump_date") == day)

    midnight = F.timestamp_micros(F.unix_date("dump_date").cast("long") * DAY)
    snapshots = (
        select_option_universe(dump, quotes, settings)
        .withColumns({"ts": midnight, "exchange": F.lit(settings.exchange)})
        .select(*INSTRUMENT_SCHEMA.names, F.col("dump_date").alias("day"))
        .hint("rebalance", "day")
    )
    with replacing_days(table, dump.select("dump_date")):
        snapshots.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("day").parquet(table)

    stored = spark.read.schema(INSTRUMENT_SCHEMA).parquet(table)
    return stored.select(
        utc_date("ts").alias("dump_date"), *INSTRUMENT_SCHEMA.names
    ).drop("ts")


def atm_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest expiry's at-the-money call and put per underlying and day, or nulls if there is no spot."""
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    quotes = spark.read.schema(INDEX_QUOTE_SCHEMA).parquet(
        f"{data_dir}/index_quotes.parquet"
    )

    option_type = F.col("instrument_type")
    listing_id = F.col("listing_id")
    spot = F.col("spot")
    pairs = (
        get_active_options(dump)
        .groupBy("dump_date", "name", "expiry", F.col("strike").alias("atm_strike"))
        .agg(
            F.min_by("instrument_token", F.when(option_type == CALL, listing_id)).alias(
                "ce_token"
            ),
            F.min_by("instrument_token", F.when(option_type == PUT, listing_id)).alias(
                "pe_token"
            ),
        )
    )
    sort_key = F.when(
        spot.isNotNull(),
        F.struct("expiry", F.abs(F.col("atm_strike") - spot), "atm_strike"),
    )
    return (
        pairs.join(get_daily_spot_prices(quotes), ["dump_date", "name"], "left")
        .groupBy("dump_date", "name", "spot")
        .agg(
            F.min("expiry").alias("expiry"),
            F.min_by(F.struct("atm_strike", "ce_token", "pe_token"), sort_key).alias(
                "pair"
            ),
        )
        .select("dump_date", "name", "expiry", "spot", "pair.*")
    )


def subscription_set(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the tokens to subscribe to each day: the option universe plus the quoted indices."""
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    quotes = spark.read.schema(INDEX_QUOTE_SCHEMA).parquet(
        f"{data_dir}/index_quotes.parquet"
    )

    universe = select_option_universe(dump, quotes, settings)
    options = universe.select(
        F.col("dump_date").alias("trade_date"),
        "instrument_token",
        F.lit(True).alias("option"),
    )
    indices = quotes.select(
        utc_date("quoted_at").alias("trade_date"),
        "instrument_token",
        F.lit(False).alias("option"),
    )
    return (
        options.unionByName(indices)
        .groupBy("trade_date", "instrument_token")
        .agg(
            F.bool_or("option").alias("is_option"),
            F.bool_or(~F.col("option")).alias("is_index"),
        )
    )


def subscription_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the options to subscribe to and unsubscribe from at each daily refresh, relative to the previous dump."""
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    quotes = spark.read.schema(INDEX_QUOTE_SCHEMA).parquet(
        f"{data_dir}/index_quotes.parquet"
    )

    # The calendar has one row per day, so it is small enough for an unpartitioned window and a broadcast.
    next_date = F.lead("dump_date").over(Window.orderBy("dump_date"))
    calendar = dump.select("dump_date").distinct().withColumn("next_date", next_date)

    # Each option in a day's universe emits a subscribe for that day and an unsubscribe for the next dump date. If the
    # option stays in the universe, the two actions on the same date cancel out.
    actions = F.array(
        F.struct(F.col("dump_date"), F.lit("subscribe").alias("action")),
        F.struct(
            F.col("next_date").alias("dump_date"), F.lit("unsubscribe").alias("action")
        ),
    )
    return (
        select_option_universe(dump, quotes, settings)
        .join(F.broadcast(calendar), "dump_date")
        .select("instrument_token", "trading_symbol", F.inline(actions))
        .filter(F.col("dump_date").isNotNull())
        .groupBy("dump_date", "instrument_token", "trading_symbol")
        .agg(F.min("action").alias("action"), F.count("*").alias("claims"))
        .filter(F.col("claims") == 1)
        .drop("claims")
    )


def universe_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count subscribed options and expiries per listed underlying and day, including zero counts."""
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    quotes = spark.read.schema(INDEX_QUOTE_SCHEMA).parquet(
        f"{data_dir}/index_quotes.parquet"
    )

    underlyings = (
        build_instrument_master(dump)
        .filter(F.col("name").isNotNull())
        .select("dump_date", "name")
        .distinct()
    )
    counts = (
        select_option_universe(dump, quotes, settings)
        .groupBy("dump_date", "name")
        .agg(
            F.count("*").alias("option_tokens"),
            F.count_if(F.col("instrument_type") == CALL).alias("calls"),
            F.count_if(F.col("instrument_type") == PUT).alias("puts"),
            F.count_distinct("expiry").alias("expiries"),
        )
    )
    return underlyings.join(counts, ["dump_date", "name"], "left").fillna(0)


def retrain_symbol_choice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the default symbols for scheduled retraining: the first ``retrain_symbols`` in each day's universe."""
    dump = spark.read.schema(INSTRUMENT_DUMP_SCHEMA).parquet(
        f"{data_dir}/instrument_dump.parquet"
    )
    quotes = spark.read.schema(INDEX_QUOTE_SCHEMA).parquet(
        f"{data_dir}/index_quotes.parquet"
    )

    listing_window = Window.partitionBy("dump_date").orderBy(
        "name", "expiry", "listing_id"
    )
    return (
        select_option_universe(dump, quotes, settings)
        .withColumn("choice_no", F.row_number().over(listing_window))
        .filter(F.col("choice_no") <= settings.retrain_symbols)
        .select(
            "dump_date",
            "choice_no",
            "instrument_token",
            "trading_symbol",
            "instrument_type",
        )
    )
