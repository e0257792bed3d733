"""User behaviour models trained on the daily store."""
