"""Frequent itemset mining over the tyre, weather and race conditions of laps."""
