"""Lead delivery: the daily run, its variants, and audience selection."""
