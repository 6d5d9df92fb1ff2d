"""Operators that prepare text for training language models: near-duplicate
joins, packing, secret scans, repeated text removal, web archives, vector
search, benchmark decontamination, toxicity scores and token counts."""
