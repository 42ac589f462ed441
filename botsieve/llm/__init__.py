"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` (integer) and ``text`` columns. They all
process the full text, treat null text as empty, replace invalid UTF-8 bytes with U+FFFD, and
return an empty result for empty input. Operators named ``with_...`` add columns to their input,
overwriting any with the same name. The others ignore extra input columns.

Nothing else in the library imports this package.
"""
