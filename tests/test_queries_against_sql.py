"""Compare every query that can be expressed in SQL with its DuckDB reference query."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tickloom.plans import duckdb_sql as plans_sql
from tickloom.plans import evaluation, labels, monitoring, options, signals
from tickloom.sources import duckdb_sql as sources_sql
from tickloom.sources import instruments, ticks
from tickloom.streaming import bars, heartbeat, market
from tickloom.streaming import duckdb_sql as streaming_sql

REFERENCE_SQL = {
    ticks.store_bootstrap: sources_sql.STORE_SUMMARY,
    ticks.tick_store_upsert: sources_sql.MERGED_TICK_TABLE,
    ticks.message_file_ingest: sources_sql.MESSAGE_TICK_TABLE,
    ticks.message_quarantine: sources_sql.UNREADABLE_MESSAGES,
    ticks.feature_history_scan: sources_sql.RECENT_FEATURES,
    ticks.tick_history_scan: sources_sql.RECENT_TICKS_OF_BUSIEST_SYMBOL,
    ticks.tick_flatten: sources_sql.FLAT_TICKS,
    ticks.tick_dedup: sources_sql.TICK_VERSIONS,
    ticks.tick_enrich: sources_sql.ENRICHED_TICKS,
    ticks.epoch_normalise: sources_sql.MESSAGE_EVENT_TIMES,
    ticks.message_validation: sources_sql.MESSAGE_VALIDATION,
    ticks.tick_buffer_snapshot: sources_sql.HISTORY_BUFFERS,
    options.latest_open_interest: plans_sql.LATEST_OPEN_INTEREST,
    options.put_call_ratio: plans_sql.PUT_CALL_RATIO,
    options.spot_asof: plans_sql.OPTION_SPOTS,
    options.option_moneyness: plans_sql.MONEYNESS,
    options.black_scholes_value: plans_sql.MODEL_VALUES,
    options.implied_volatility: plans_sql.IMPLIED_VOLATILITY,
    options.volatility_surface: plans_sql.VOLATILITY_SURFACE,
    options.option_chain_close: plans_sql.CLOSING_CHAIN,
    instruments.universe_refresh: sources_sql.OPTION_UNIVERSE,
    instruments.instrument_master_load: sources_sql.TYPED_MASTER,
    instruments.upcoming_expiries: sources_sql.UPCOMING_EXPIRIES,
    instruments.atm_pair: sources_sql.ATM_PAIRS,
    options.atm_strike_changes: plans_sql.ATM_STRIKE_CHANGES,
    instruments.subscription_set: sources_sql.SUBSCRIPTION_SET,
    instruments.subscription_changes: sources_sql.SUBSCRIPTION_CHANGES,
    instruments.universe_counts: sources_sql.UNIVERSE_COUNTS,
    instruments.retrain_symbol_choice: sources_sql.DEFAULT_TRAINING_SYMBOLS,
    labels.training_set_build: plans_sql.TRAINING_SET,
    labels.label_balance: plans_sql.LABEL_BALANCE,
    labels.label_horizon_sweep: plans_sql.HORIZON_SWEEP,
    labels.training_row_validation: plans_sql.ROW_VALIDATION,
    labels.chronological_split: plans_sql.CHRONOLOGICAL_SPLIT,
    labels.class_weight: plans_sql.CLASS_WEIGHTS,
    labels.scaler_statistics: plans_sql.SCALER_STATISTICS,
    labels.training_matrix: plans_sql.TRAINING_MATRIX,
    labels.training_sequences: plans_sql.TRAINING_SEQUENCES,
    labels.scoring_sequences: plans_sql.SCORING_SEQUENCES,
    signals.tree_score: plans_sql.TREE_SCORES,
    signals.ensemble_decision: plans_sql.ENSEMBLE_DECISIONS,
    signals.signal_cooldown: plans_sql.SIGNALS_AFTER_COOLDOWN,
    evaluation.classification_report: plans_sql.CLASSIFICATION_REPORT,
    evaluation.roc_auc: plans_sql.AUC_BY_VERSION,
    evaluation.hourly_roc_auc: plans_sql.AUC_BY_HOUR,
    evaluation.confidence_threshold_sweep: plans_sql.THRESHOLD_SWEEP,
    evaluation.signal_outcomes: plans_sql.SIGNAL_OUTCOMES,
    evaluation.paper_trade_book: plans_sql.PAPER_TRADES,
    evaluation.paper_trade_pnl: plans_sql.DAILY_PROFITS,
    monitoring.stage_counters: plans_sql.STAGE_COUNTERS,
    monitoring.late_tick_report: plans_sql.LATE_TICK_REPORT,
    monitoring.feed_outages: plans_sql.FEED_OUTAGES,
    market.latest_quote_stream: streaming_sql.LATEST_QUOTES,
    market.put_call_ratio_stream: streaming_sql.LIVE_PUT_CALL_RATIO,
    market.spot_asof_stream: streaming_sql.LIVE_OPTION_SPOTS,
    market.late_tick_indicator_stream: streaming_sql.ON_TIME_INDICATORS,
    market.ingest_stats_stream: streaming_sql.INGEST_RATES,
    market.forward_label_stream: streaming_sql.FORWARD_LABELS,
    bars.minute_bars_stream: streaming_sql.MINUTE_BARS,
    heartbeat.feed_heartbeat_stream: streaming_sql.CONNECTION_REPORTS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_recorded_data(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    assert_same_rows(
        query(spark, str(data_dir)), run_sql(REFERENCE_SQL[query], data_dir)
    )


@parametrize_queries
@pytest.mark.usefixtures("small_tasks")
def test_matches_sql_on_dirty_data_with_small_tasks(spark, data_dir, query):
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    assert expected.num_rows
    assert_same_rows(query(spark, data_dir), expected)
