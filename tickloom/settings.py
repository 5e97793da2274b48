"""All parameters that affect job results, with their defaults."""

from dataclasses import dataclass, fields, replace


@dataclass(frozen=True)
class Settings:
    """Job parameters. Changing a window size does not rename its feature columns (``rsi_14``, ``high_30s``)."""

    # Option universe
    exchange: str = "NFO"
    expiries: int = 2
    strikes_each_side: int = 10
    retrain_symbols: int = 4

    # Rolling indicators
    history_ticks: int = 600
    warm_up_ticks: int = 5
    recent_seconds: int = 30
    rsi_steps: int = 14
    band_ticks: int = 20
    band_deviations: float = 2.0
    lateness_seconds: int = 10

    # Option pricing
    interest_rate: float = 0.065
    assumed_volatility: float = 0.3
    min_volatility: float = 0.001
    max_volatility: float = 5.0
    price_tolerance: float = 1e-6

    # Labels
    horizon_seconds: int = 60
    horizon_slack_seconds: int = 30
    rise_threshold: float = 0.003

    # Training
    train_pct: int = 80
    lookback_hours: float = 4.0
    retrain_minutes: int = 30
    seed: int = 42
    min_tree_rows: int = 5000
    trees: int = 200
    tree_depth: int = 6
    learning_rate: float = 0.05
    # Number of bins whose edges are the candidate splits. Spark estimates the edges from a sample of tree_bins squared
    # rows (at least 10,000). Split selection and leaf values use all rows.
    tree_bins: int = 32
    # Minimum fraction of the training weight per leaf. Rows from the same minute have nearly the same label, so a small
    # leaf would overfit by identifying a time period from its price level.
    min_leaf_share: float = 0.05
    # When a run trains many models, those with at most this many training rows are each boosted in a single task; the
    # rest use distributed training. A task computes bin edges from all rows, so its trees differ from Spark ML's only
    # when Spark ML would sample. A task needs about 400 bytes per row.
    task_boosting_rows: int = 1_000_000
    # The remaining models use Spark ML up to this many training rows. Larger ones are boosted on blocks of binned rows,
    # in about one pass per tree, with bin edges estimated from at least 50,000 rows.
    spark_ml_rows: int = 100_000
    min_sequence_rows: int = 200
    sequence_steps: int = 60
    network_layers: int = 2
    network_units: int = 128
    network_dropout: float = 0.2
    network_passes: int = 30
    network_learning_rate: float = 0.002

    # Signals
    min_sequence_steps: int = 5
    confidence_pct: int = 65
    cooldown_seconds: int = 30
    snapshot_features: int = 5

    # Monitoring
    stats_seconds: int = 30

    def __post_init__(self) -> None:
        if self.history_ticks < max(
            self.rsi_steps + 1, self.band_ticks, self.warm_up_ticks
        ):
            raise ValueError(
                "history_ticks must cover the RSI, the bands and the warm-up"
            )
        if not 0 < self.train_pct < 100:
            raise ValueError("train_pct must lie between 0 and 100")
        if not 1 <= self.tree_depth <= 8:
            raise ValueError("tree_depth must be at least 1 and at most 8")
        if not 50 < self.confidence_pct <= 100:
            raise ValueError("confidence_pct must be above 50 and at most 100")
        if (
            min(self.network_layers, self.network_units, self.network_passes) < 1
            or not 0 <= self.network_dropout < 1
        ):
            raise ValueError(
                "A network needs a layer, a unit and a pass, and a dropout of at least 0 and below 1"
            )
        if self.min_sequence_steps > self.sequence_steps:
            raise ValueError("min_sequence_steps cannot exceed sequence_steps")

    @property
    def sequence_spans(self) -> list[int]:
        """Trailing window sizes, in steps, over which a trained sequence model averages its features."""
        return sorted({1, self.min_sequence_steps, self.sequence_steps})

    def overridden(self, **overrides: str) -> "Settings":
        """Return a copy with the given overrides parsed from strings, such as command-line arguments."""
        field_types = {field.name: field.type for field in fields(self)}
        if unknown := sorted(overrides.keys() - field_types.keys()):
            raise ValueError(f"Unknown settings: {', '.join(unknown)}")
        return replace(
            self,
            **{name: field_types[name](value) for name, value in overrides.items()},
        )


DEFAULT_SETTINGS = Settings()
