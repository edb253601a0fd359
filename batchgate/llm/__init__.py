"""Jobs that turn a raw text corpus into training data: scoring, deduplication, mixing, packing, search."""
