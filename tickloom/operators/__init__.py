"""Time-series operators that stay parallel under heavy key skew."""
