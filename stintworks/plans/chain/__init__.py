"""End-to-end pipeline from the landed feed to a published, audited warehouse."""
