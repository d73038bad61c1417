"""Models trained on lake data. Row-level work runs in Spark; only a few aggregates are collected to the driver."""
