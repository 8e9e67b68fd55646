"""Merge season stores into one warehouse with shared dimensions and collision-free ids."""
