"""Daily and weekly user-activity rollups on Spark."""
