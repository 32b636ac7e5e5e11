"""Models fitted to the stored tables. They are trained by aggregation, held as tables and applied with joins."""
