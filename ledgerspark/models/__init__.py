"""Models trained on the postings. All models are deterministic across runs."""
