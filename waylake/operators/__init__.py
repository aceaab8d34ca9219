"""Generic DataFrame operators not built into Spark, independent of the trip and vehicle domain."""
