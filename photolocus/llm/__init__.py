"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Nothing else in photolocus depends on this package.
"""
