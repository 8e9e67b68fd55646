"""Reports that span multiple fact tables: careers, wet pace, tyre strategies and corner speeds."""
