"""Dense feature extraction for toxicity classification."""

import re
from string import ascii_uppercase, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsmith.llm.batches import WHITESPACE, offsets_to_segment_ids, split_words

# Common English insults, profanity and threats. Terms in other languages are learned from labels.
ABUSIVE_WORDS = """
    asshole bastard bitch bullshit crap cretin dickhead disgusting dumb dumbass fuck fucker fucking
    idiot idiotic idiots imbecile jackass jerk kys loser losers moron moronic morons pathetic prick
    scum scumbag shit shitty stfu stupid vermin wanker worthless
""".split()

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself you're u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
""".split()

STEM_LENGTHS = (5, 7)
"""Prefix lengths used as stems. Each stem is a separate term, so inflected forms also match."""
STEM_MARKER = "\t"
"""Suffix that marks a lexicon term as a stem. It cannot occur in a word."""

CONTEXT_WINDOW_WORDS = 5
STRONG_WEIGHT_THRESHOLD = 4.5

FEATURES = [
    "log_words",
    "abusive_density",
    "weight_density",
    "weight_per_root_length",
    "strong_terms",
    "strong_density",
    "highest_weight",
    "second_weight",
    "third_weight",
    "second_person_density",
    "addressed_abuse_density",
    "capital_share",
    "shouted_word_share",
    "punctuation_share",
    "exclamation_density",
    "obfuscated_word_share",
]

_PUNCTUATION = f"{punctuation}¡¿«»“”„‘’…"
# Matches leetspeak ("1d!ot"), separators between letters ("i.d.i.o.t") and elongated vowels.
_OBFUSCATION_PATTERN = r"[a-z][013457@$!*]+[a-z]|^[01345][a-z]{3}|^([a-z][._-]){3}|a{4}|e{4}|i{4}|o{4}|u{4}"
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "._-")


class Lexicon(NamedTuple):
    """Words and marked stems, each weighted by its log odds ratio of occurring in toxic text."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the maximum weight over each word and its stems, using 0 for unlisted terms."""
        stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
        terms = [
            words,
            *(pc.binary_join_element_wise(stem, "", STEM_MARKER) for stem in stems),
        ]
        indices = pc.index_in(pa.concat_arrays(terms), self.terms).fill_null(
            len(self.terms)
        )
        return (
            np.append(self.weights, 0)[indices.to_numpy()]
            .reshape(len(terms), -1)
            .max(axis=0)
        )


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _normalize_tokens(tokens: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return lowercased, punctuation-trimmed, deobfuscated tokens and an obfuscation mask."""
    words = pc.utf8_trim(pc.utf8_lower(tokens), _PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(words, _OBFUSCATION_PATTERN)
    deobfuscated = [
        re.sub(r"(.)\1{2,}", r"\1", word.translate(_DEOBFUSCATION_TABLE))
        for word in words.filter(is_obfuscated).to_pylist()
    ]
    words = pc.replace_with_mask(
        words, is_obfuscated, pa.array(deobfuscated, pa.string())
    )
    return words.dictionary_encode(), _to_numpy_mask(is_obfuscated)


def distinct_words(texts: pa.Array) -> pa.Array:
    """Return a list of distinct normalized words for each text."""
    tokens = split_words(texts, WHITESPACE)
    words, _ = _normalize_tokens(tokens.distinct.cast(pa.string()))
    pairs = np.sort(
        offsets_to_segment_ids(tokens.offsets) << 32
        | words.indices.to_numpy()[tokens.codes]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, words.dictionary.take(pairs & 0xFFFFFFFF))


def _top_three_weights(
    texts: np.ndarray, weights: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the three highest weights per text as a zero-padded (3, n_texts) array."""
    order = np.lexsort((-weights, texts))
    texts, weights = texts[order], weights[order]
    ranks = np.arange(len(texts)) - np.searchsorted(texts, texts)
    top_weights = np.zeros((3, n_texts))
    top_weights[ranks[ranks < 3], texts[ranks < 3]] = weights[ranks < 3]
    return top_weights


def _count_characters(texts: pa.Array, *charsets: str) -> list[np.ndarray]:
    """Return per-text counts for each character set. Only ASCII characters are counted."""
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    return [
        np.array(
            [len(text) - len(text.translate(None, chars)) for text in encoded_texts]
        )
        for chars in (charset.encode("ascii", "ignore") for charset in charsets)
    ]


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of `FEATURES` per text. A text without words yields all zeros."""
    tokens = split_words(texts, WHITESPACE, lower=False)
    raw_tokens = tokens.distinct.cast(pa.string())
    words, is_obfuscated = _normalize_tokens(raw_tokens)
    word_ids = words.indices.to_numpy()[tokens.codes]
    text_ids = offsets_to_segment_ids(tokens.offsets)
    n_words = np.maximum(np.diff(tokens.offsets), 1)
    n_characters = np.maximum(pc.utf8_length(texts).to_numpy(), 1)

    def sum_per_text(
        selection: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[selection], values, len(texts))

    is_abusive = _to_numpy_mask(pc.is_in(words.dictionary, pa.array(ABUSIVE_WORDS)))
    weights = np.maximum(
        lexicon.weigh(words.dictionary), STRONG_WEIGHT_THRESHOLD * is_abusive
    )
    hits = np.flatnonzero((weights > 0)[word_ids])
    # Deduplicate words within each text so that repeating a benign word cannot inflate the total.
    unique_hits = hits[
        np.unique(text_ids[hits] << 32 | word_ids[hits], return_index=True)[1]
    ]
    hit_weights = weights[word_ids[unique_hits]]
    total_weight = sum_per_text(unique_hits, hit_weights)

    is_second_person = _to_numpy_mask(
        pc.is_in(words.dictionary, pa.array(SECOND_PERSON_WORDS))
    )
    pronoun_positions = np.flatnonzero(is_second_person[word_ids])
    window_start = np.maximum(
        hits - CONTEXT_WINDOW_WORDS, tokens.offsets[text_ids[hits]]
    )
    window_end = np.minimum(
        hits + CONTEXT_WINDOW_WORDS + 1, tokens.offsets[text_ids[hits] + 1]
    )
    targeted_hits = hits[
        np.searchsorted(pronoun_positions, window_start)
        < np.searchsorted(pronoun_positions, window_end)
    ]

    is_all_caps = _to_numpy_mask(
        pc.and_(
            pc.utf8_is_upper(raw_tokens), pc.greater(pc.binary_length(raw_tokens), 2)
        )
    )
    n_uppercase, n_punctuation, n_exclamations = _count_characters(
        texts, ascii_uppercase, _PUNCTUATION, "!?"
    )
    return np.column_stack(
        [
            np.log(n_words),
            sum_per_text(is_abusive[word_ids]) / n_words,
            total_weight / n_words,
            total_weight / np.sqrt(n_words),
            sum_per_text(unique_hits[hit_weights >= STRONG_WEIGHT_THRESHOLD]),
            sum_per_text(hits[weights[word_ids[hits]] >= STRONG_WEIGHT_THRESHOLD])
            / n_words,
            *_top_three_weights(text_ids[unique_hits], hit_weights, len(texts)),
            sum_per_text(pronoun_positions) / n_words,
            sum_per_text(targeted_hits) / n_words,
            n_uppercase / n_characters,
            sum_per_text(is_all_caps[tokens.codes]) / n_words,
            n_punctuation / n_characters,
            n_exclamations / n_words,
            sum_per_text(is_obfuscated[tokens.codes]) / n_words,
        ]
    )
