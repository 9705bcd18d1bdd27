"""Text preprocessing for language-model training: filtering, deduplication, tokenising and packing.

Each operator has its own module and takes and returns DataFrames. ``queries`` applies them to a
folder of tables. Nothing else in the library depends on this package.

Operators select only the columns they need, so extra input columns never collide with internal
ones. An empty input produces an empty result.
"""
