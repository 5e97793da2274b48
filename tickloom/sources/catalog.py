"""Register the store's five tables with Spark SQL, without running a server or copying data.

Each table is exposed as a view over its directory. Spark resolves a view on every query, so queries see everything
written so far by any session, with no need to register partitions or refresh tables. The ``ticks`` view also includes
ticks that a running or crashed stream has accepted but not yet merged.
"""

from pyspark.sql import SparkSession

from tickloom.sources.storage import create_partition, resolve_hadoop_path, list_paths
from tickloom.sources.ticks import (
    MERGED_PARTS,
    PENDING_PARTS,
    PENDING_TICK_SCHEMA,
    STORE_TABLE_SCHEMAS,
    create_store,
    current_ticks_sql,
    mark_merged,
)

# Summary of the registered tables per day and symbol. Each table is aggregated first, so only aggregates are joined.
STORE_OVERVIEW = """
WITH of_ticks AS (
    SELECT day, trading_symbol, count(*) AS tick_rows, max(struct(ts, instrument_token, last_price)) AS tick
    FROM ticks GROUP BY ALL
), of_features AS (
    SELECT day, trading_symbol, count(*) AS feature_rows FROM features GROUP BY ALL
), of_signals AS (
    SELECT day, trading_symbol, count(*) AS signal_rows, max(struct(ts, instrument_token, signal)) AS sent
    FROM signals GROUP BY ALL
)
SELECT day AS trade_date, trading_symbol, coalesce(tick_rows, 0) AS tick_rows,
    coalesce(feature_rows, 0) AS feature_rows, coalesce(signal_rows, 0) AS signal_rows,
    tick.ts AS last_tick_ts, tick.last_price, sent.signal AS last_signal
FROM of_ticks FULL JOIN of_features USING (day, trading_symbol) FULL JOIN of_signals USING (day, trading_symbol)
"""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _parquet_relation(spark: SparkSession, folder: str) -> str:
    """Return a SQL relation for ``folder``, fully qualified so that it does not depend on the working directory."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return f"parquet.{_quote_identifier(file_system.makeQualified(path).toString())}"


def _tick_table_sql(spark: SparkSession, table: str) -> str:
    """Return SQL for the tick table plus its pending ticks, creating an empty pending part for schema inference."""
    create_partition(spark, f"{table}/{PENDING_PARTS}/part=none", PENDING_TICK_SCHEMA)
    if not list_paths(spark, f"{table}/{MERGED_PARTS}/part=none/*.parquet"):
        mark_merged(spark, table, "none")
    parts, merged = (
        _parquet_relation(spark, f"{table}/{folder}")
        for folder in (PENDING_PARTS, MERGED_PARTS)
    )
    pending_sql = f"(SELECT * FROM {parts} LEFT ANTI JOIN {merged} USING (part))"
    return f"({current_ticks_sql(_parquet_relation(spark, table), pending_sql)})"


def register_store_tables(
    spark: SparkSession, store_dir: str, database: str | None = None
) -> None:
    """Register ``ticks``, ``features``, ``signals``, ``instruments`` and ``paper_trades`` as Spark SQL views.

    Each view has its declared columns followed by ``day``, the UTC date of ``ts``; filtering on it prunes partitions.
    Views are temporary by default. With ``database``, they are created in that database of the session's catalog
    and persist as long as the catalog does. Missing tables are created, and registering again leaves data unchanged.
    """
    create_store(spark, store_dir)
    if database is not None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, schema in STORE_TABLE_SCHEMAS.items():
        view = (
            f"TEMPORARY VIEW {name}"
            if database is None
            else f"VIEW {_quote_identifier(database)}.{name}"
        )
        source = (_tick_table_sql if name == "ticks" else _parquet_relation)(
            spark, f"{store_dir}/{name}"
        )
        spark.sql(
            f"CREATE OR REPLACE {view} AS SELECT {', '.join(map(_quote_identifier, schema.names))}, day FROM {source}"
        )
