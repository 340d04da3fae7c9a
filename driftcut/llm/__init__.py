"""Text preprocessing for language-model training: archives, filtering, deduplication, formatting, packing.

The rest of the library does not depend on this package.
"""
