"""Text preprocessing for language model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with a `text` column and, where they need to identify rows,
an integer `doc_id`. Each row is treated as a separate document, so ids may be null or duplicated.
The rest of the library does not depend on this package.
"""
