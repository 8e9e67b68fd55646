"""Load the landed timing feed into normalised season stores."""
