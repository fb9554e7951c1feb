"""Order MinHash fingerprints, computed with built-in Spark functions and no shuffle.

Standard MinHash treats a text as a set. Order MinHash (Marçais et al., "Locality-sensitive hashing
for the edit distance", 2019) is also sensitive to repetition and order:

1. Each k-mer, a sequence of k consecutive words, is tagged with its occurrence number.
2. Each signature slot ranks the tagged k-mers by its own random permutation and selects the
   first few.
3. The selected k-mers are sorted by position in the text, and the resulting tuple is hashed.

The slots' permutations are rotations of one random permutation, so only a single sort is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.functions.columns import ColumnOrName, as_column
from starsmith.llm.columns import lower_bound, let

# Thai, Lao, Chinese and Japanese are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

# Each k-mer is packed into a single sort key, with its hash in the high bits and its position in
# the low bits. A Spark string cannot contain more than 2**30 words.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _pack_hash_position(kmer_hash: Column, position: Column) -> Column:
    return _unpack_hash(kmer_hash).bitwiseOR(position)


def _unpack_hash(packed: Column) -> Column:
    return packed.bitwiseAND(~_POSITION_MASK)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK)


def _rehash_repeated_kmers(grouped: Column) -> Column:
    """Rehash each repeated k-mer with its occurrence number. `grouped` must be sorted."""

    def rehash_if_repeated(packed: Column, idx: Column) -> Column:
        kmer = _unpack_hash(packed)
        rehashed = _pack_hash_position(
            F.xxhash64(kmer, idx - lower_bound(grouped, kmer)), _unpack_position(packed)
        )
        return F.when(F.get(grouped, idx - 1) >= kmer, rehashed).otherwise(packed)

    return F.transform(grouped, rehash_if_repeated)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of `slots` hashed tuples, each with `tuple_size` k-mers of `k` words.

    Signatures are comparable only if computed with the same parameters. A text with fewer than k
    words is a single k-mer. Null, empty and blank texts have the same signature. Signatures are
    sensitive to case and punctuation, but not to the type or amount of whitespace.
    """

    k: int = 2
    tuple_size: int = 2
    slots: int = 64

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.slots) < 1:
            raise ValueError("k, tuple_size and slots must be at least 1")

    def signature(self, text: ColumnOrName) -> Column:
        """Return the signature of the full text as an array with one 32-bit hash per slot."""
        words = F.regexp_extract_all(
            F.coalesce(as_column(text), F.lit("")), F.lit(WORD_PATTERN), 0
        )
        return let(let(words, self._kmers), self._signature_of_kmers)

    def _kmers(self, words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - self.k, F.lit(0)))
        return F.transform(
            starts,
            lambda start: F.xxhash64(*(F.get(words, start + i) for i in range(self.k))),
        )

    def _signature_of_kmers(self, kmers: Column) -> Column:
        grouped = F.sort_array(
            F.transform(kmers, lambda kmer, idx: _pack_hash_position(kmer, idx))
        )
        origins = (slot * 2**64 // self.slots - 2**63 for slot in range(self.slots))
        rotations = F.expr(f"array({', '.join(f'{origin}L' for origin in origins)})")
        return let(
            F.sort_array(let(grouped, _rehash_repeated_kmers)),
            lambda ranked: F.transform(
                rotations, lambda origin: self._slot(kmers, ranked, origin)
            ),
        )

    def _slot(self, kmers: Column, ranked: Column, origin: Column) -> Column:
        """Hash, in text order, the first `tuple_size` k-mers from `origin` on the hash ring."""

        def select_positions(start: Column) -> Column:
            selected = (
                ranked[(start + i) % F.size(ranked)] for i in range(self.tuple_size)
            )
            return F.sort_array(
                F.array(*(_unpack_position(packed).cast("int") for packed in selected))
            )

        sorted_positions = let(lower_bound(ranked, origin), select_positions)
        return F.hash(F.transform(sorted_positions, lambda position: kmers[position]))


def signature_to_hex(signature: ColumnOrName) -> Column:
    """Encode a signature as a lowercase hex string with eight digits per slot."""
    hex_slots = F.transform(
        signature, lambda slot: F.lpad(F.hex(slot.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.lower(F.array_join(hex_slots, ""))


def signature_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, near 0 for unrelated ones."""
    matching_slots = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return F.size(matching_slots) / F.size(left)


def add_fingerprints(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace the `signature` column and its hex encoding, `fingerprint`."""
    signatures_df = docs.withColumn("signature", hasher.signature("text"))
    return signatures_df.withColumn("fingerprint", signature_to_hex("signature"))
