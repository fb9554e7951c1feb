"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Uses the adaptive prefix filter from Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012).

- `shingles` converts texts to sets of shingle hashes.
- `prefixes` sorts each set by ascending shingle frequency and chooses its prefix length.
- `tiles` groups sets with overlapping prefixes into bounded-size tiles and verifies the candidates.
- `join` computes connected components from the links and drops near duplicates.
"""
