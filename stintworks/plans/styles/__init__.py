"""Build driver profiles for corners and straights, and cluster them into driving styles."""
