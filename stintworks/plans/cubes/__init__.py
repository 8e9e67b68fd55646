"""Results, lap and telemetry cubes: typed fact tables, queries and materialized rollups."""
