"""Detect and remove evaluation benchmark passages in training text.

Texts are compared word by word. A word is a run of ASCII letters, digits and non-ASCII characters,
with A-Z lowercased. Benchmark items are broadcast to the executors and indexed in a suffix
automaton; the corpus is streamed through it and never shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsmith.llm.batches import concat_ranges, find_run_offsets, split_words
from starsmith.llm.columns import temp_column_name, sanitize_text
from starsmith.llm.suffix_automaton import SuffixAutomaton
from starsmith.llm.window_filter import WindowFilter
from starsmith.llm.workers import map_texts
from starsmith.sources.staging import stage

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_UNKNOWN = -1
_SPAN_FIELDS = ["first_word", "end_word", "first_byte", "end_byte"]
_SPANS_TYPE = f"array<struct<{', '.join(f'{field}: int' for field in _SPAN_FIELDS)}>>"
_MATCH_RESULT_TYPE = (
    f"struct<n_words: long, longest_match: long, item_ids: array<string>, spans: {_SPANS_TYPE}, "
    "rest_matches: boolean>"
)
_PREFILTER_RESULT_TYPE = "struct<n_words: long, may_match: boolean>"


@dataclass(frozen=True)
class MatchThresholds:
    """A match qualifies if it has at least `min_words` words or covers `min_coverage` of an item.

    With the defaults, that is any ten consecutive words of an item, or all of a shorter item.
    """

    min_words: int = 10
    min_coverage: float = 1.0

    def window_length(self, n_item_words: int) -> int:
        """Return the minimum match length, in words, for an item of the given length."""
        return max(1, min(self.min_words, math.ceil(self.min_coverage * n_item_words)))


class _Matcher:
    """Matcher for one benchmark shard.

    Items are serialized as tokenized text, and each worker lazily builds the automaton once.
    """

    def __init__(self, items: pa.Table, thresholds: MatchThresholds):
        self._item_ids = items["item_id"].to_pylist()
        self._words = split_words(items["text"].combine_chunks(), SEPARATORS)
        self._limits = thresholds
        word_counts = np.diff(self._words.offsets).tolist()
        self._lengths = [thresholds.window_length(count) for count in word_counts]
        self._shortest = thresholds.window_length(
            min(filter(None, word_counts), default=1)
        )

    @cached_property
    def _automaton(self) -> SuffixAutomaton:
        sequences = np.split(self._words.codes, self._words.offsets[1:-1])
        return SuffixAutomaton(
            [sequence.tolist() for sequence in sequences], self._lengths
        )

    def add_to(self, window_filter: WindowFilter) -> None:
        """Add every window of this shard's items to `window_filter`."""
        window_filter.add(self._words, self._lengths)

    def _stream(
        self, symbols: np.ndarray, texts: np.ndarray
    ) -> tuple[list[int], np.ndarray]:
        """Return the candidate symbols to feed to the automaton and their original positions.

        A matching window must lie within a run of in-vocabulary words in a single text, so runs
        shorter than the shortest window are skipped. An unknown symbol is appended to each run to
        reset the automaton.
        """
        run_offsets = find_run_offsets(symbols != _UNKNOWN, texts)
        starts = run_offsets[:-1]
        lengths = np.diff(run_offsets)
        is_candidate = (symbols[starts] != _UNKNOWN) & (lengths >= self._shortest)
        positions = concat_ranges(starts[is_candidate], lengths[is_candidate] + 1)
        stream = symbols.take(positions, mode="clip")
        stream[np.cumsum(lengths[is_candidate] + 1) - 1] = _UNKNOWN
        return stream.tolist(), positions

    def _rest_matches(self, symbols: np.ndarray, spans: list[dict]) -> bool:
        """Return whether a text's remaining words form a new match after removing its spans."""
        starts, ends = np.array(
            [(span["first_word"], span["end_word"]) for span in spans]
        ).T
        return any(
            self._automaton.matches(
                np.delete(symbols, concat_ranges(starts, ends - starts))
            )
        )

    def find(self, texts: pa.Array, earlier: pa.Array, check_rest: bool) -> pa.Array:
        """Match each text against this shard and merge the matches into the `earlier` results."""
        words = split_words(texts, SEPARATORS)
        word_counts = np.diff(words.offsets)
        word_to_row = np.repeat(np.arange(len(texts), dtype=np.int32), word_counts)
        vocab_ids = (
            pc.index_in(words.distinct, self._words.distinct)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        symbols = vocab_ids[words.codes]
        stream, positions = self._stream(symbols, word_to_row)

        results = [
            {**result, "n_words": count}
            for result, count in zip(earlier.to_pylist(), word_counts.tolist())
        ]
        spans_by_row: dict[int, list[tuple[int, int]]] = {}
        windows_by_row: dict[int, set[int]] = {}
        for match in self._automaton.matches(stream):
            last_pos = positions[match.end - 1]
            row, end = int(word_to_row[last_pos]), int(
                last_pos + 1 - words.offsets[word_to_row[last_pos]]
            )
            spans_by_row.setdefault(row, []).append((end - match.length, end))
            windows_by_row.setdefault(row, set()).add(match.window)
            match_length = (
                match.longest
                if match.longest >= self._limits.min_words
                else match.length
            )
            results[row]["longest_match"] = max(
                results[row]["longest_match"], match_length
            )

        text_starts = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        for row, new_spans in spans_by_row.items():
            result, word_slice = results[row], slice(*words.offsets[row : row + 2])
            starts, ends = (
                bounds[word_slice] - text_starts[row]
                for bounds in (words.starts, words.ends)
            )
            old_spans = [
                (span["first_word"], span["end_word"]) for span in result["spans"]
            ]
            result["spans"] = [
                dict(zip(_SPAN_FIELDS, (start, end, starts[start], ends[end - 1])))
                for start, end in _merge_spans(old_spans + new_spans)
            ]
            items = {
                item
                for window in windows_by_row[row]
                for item in self._automaton.holders[window]
            }
            result["item_ids"] = sorted(
                {*result["item_ids"], *(self._item_ids[i] for i in items)}
            )

        for result, start, end in zip(results, words.offsets, words.offsets[1:]):
            if check_rest and result["spans"]:
                result["rest_matches"] |= self._rest_matches(
                    symbols[start:end], result["spans"]
                )
        return pa.array(results, earlier.type)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort spans and merge those that are adjacent or overlapping."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


class Benchmark:
    """Benchmark items, with columns `item_id` and `text`, indexed for matching.

    Items with no words are ignored. Ids are compared as strings, with null treated as empty, and
    rows that share an id count as one item. An automaton needs about 100 bytes of memory per byte
    of text, so a benchmark larger than `shard_bytes` is hash-partitioned into shards of about that
    size.

    Sharding does not affect results. With multiple shards, a prefilter over all their windows first
    excludes texts that cannot match, so the corpus is scanned twice regardless of the shard count.
    """

    def __init__(
        self,
        items: DataFrame,
        thresholds: MatchThresholds = MatchThresholds(),
        shard_bytes: int = 4 << 20,
    ):
        sc = items.sparkSession.sparkContext
        items = items.select(
            [sanitize_text(col).alias(col) for col in ["item_id", "text"]]
        ).distinct()
        n_bytes = items.agg(
            F.sum(F.octet_length("item_id") + F.octet_length("text"))
        ).first()[0]
        n_shards = math.ceil((n_bytes or 1) / shard_bytes)
        if n_shards == 1:
            self._shards = [sc.broadcast(_Matcher(items.toArrow(), thresholds))]
            self._windows = None
            return

        items = stage(items)
        window_filter = WindowFilter(n_bytes)
        self._shards = []
        for shard_id in range(n_shards):
            shard_items = items.where(
                F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_id
            )
            matcher = _Matcher(shard_items.toArrow(), thresholds)
            matcher.add_to(window_filter)
            self._shards.append(sc.broadcast(matcher))
        self._windows = sc.broadcast(window_filter)

    def with_findings(
        self, docs: DataFrame, name: str, check_rest: bool = False
    ) -> DataFrame:
        """Add a struct column `name` with the match results for `text` across all shards.

        The `rest_matches` field is only computed if `check_rest` is set. It depends on the final
        spans, so it requires a second pass over every shard except the last.
        """
        spark = docs.sparkSession

        def match_shard(
            df: DataFrame, shard: Broadcast[_Matcher], is_final: bool
        ) -> DataFrame:
            match_fn = _make_match_fn(shard, check_rest and is_final)
            return df.withColumn(
                name, map_texts(spark, match_fn, _MATCH_RESULT_TYPE, "text", name)
            )

        if self._windows is None:
            initial_df = docs.withColumn(name, _empty_match_result(F.lit(0)))
            return match_shard(initial_df, self._shards[0], is_final=True)

        prefilter_result = map_texts(
            spark, _make_prefilter_fn(self._windows), _PREFILTER_RESULT_TYPE, "text"
        )
        flagged_df = docs.withColumn(name, prefilter_result)
        may_match = F.col(name)["may_match"]
        clean_df, candidates_df = (
            flagged_df.where(condition).withColumn(
                name, _empty_match_result(F.col(name)["n_words"])
            )
            for condition in (~may_match, may_match)
        )
        last_idx = len(self._shards) - 1
        for idx, shard in enumerate(
            self._shards + self._shards[: last_idx if check_rest else 0]
        ):
            # Materialize between shards so that no task holds two automata in memory at once.
            candidates_df = match_shard(
                stage(candidates_df), shard, is_final=idx >= last_idx
            )
        return clean_df.union(candidates_df)


def _empty_match_result(n_words: Column) -> Column:
    return F.struct(n_words, F.lit(0), F.array(), F.array(), F.lit(False)).cast(
        _MATCH_RESULT_TYPE
    )


def _make_match_fn(
    shard: Broadcast[_Matcher], check_rest: bool
) -> Callable[..., pa.Array]:
    return lambda texts, earlier: shard.value.find(texts, earlier, check_rest)


def _make_prefilter_fn(
    window_filter: Broadcast[WindowFilter],
) -> Callable[[pa.Array], pa.Array]:
    def prefilter(texts: pa.Array) -> pa.Array:
        words = split_words(texts, SEPARATORS)
        columns = [np.diff(words.offsets), window_filter.value.may_match(words)]
        return pa.StructArray.from_arrays(columns, ["n_words", "may_match"])

    return prefilter


def _count_matched_words(spans: Column) -> Column:
    lengths = F.transform(spans, lambda span: span["end_word"] - span["first_word"])
    return F.aggregate(
        lengths, F.lit(0).cast("long"), lambda total, length: total + length
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a newline."""
    text_bytes = sanitize_text(text).cast("binary")
    starts = F.array_prepend(spans["end_byte"], 0)
    ends = F.array_append(spans["first_byte"], F.octet_length(text_bytes))
    segments = F.zip_with(
        starts, ends, lambda a, b: F.substring(text_bytes, a + 1, b - a).cast("string")
    )
    return F.array_join(segments, "\n")


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Add or replace columns describing each text's overlap with the benchmark.

    - n_words: the number of words in the text, or 0 if it is null;
    - n_hit: the number of words inside a qualifying match;
    - longest_match: the length in words of the longest qualifying match, or 0 if there is none;
    - item_ids: the ids of the matched items, sorted as strings;
    - spans: the runs of matched words, as zero-based ranges [first_word, end_word) and
      [first_byte, end_byte).
    """
    temp_col = temp_column_name()
    result = F.col(temp_col)
    columns = {
        "n_words": result["n_words"],
        "n_hit": _count_matched_words(result["spans"]),
        **{field: result[field] for field in ["longest_match", "item_ids", "spans"]},
    }
    return benchmark.with_findings(docs, temp_col).withColumns(columns).drop(temp_col)


def decontaminate(
    docs: DataFrame, benchmark: Benchmark, max_hit_share: float = 0.5
) -> DataFrame:
    """Replace each span of `text` reported by `find_contamination` with a newline.

    A row is dropped if the fraction of matched words exceeds `max_hit_share`, or if the remaining
    text still matches the benchmark. Rows with no match, including null texts, are unchanged.
    """
    temp_col = temp_column_name()
    result = F.col(temp_col)
    spans = F.col(temp_col)["spans"]
    text = F.col("text")
    cleaned_text = F.when(F.size(spans) > 0, _remove_spans(text, spans)).otherwise(text)
    return (
        benchmark.with_findings(docs, temp_col, check_rest=True)
        .where(
            (_count_matched_words(spans) <= max_hit_share * result["n_words"])
            & ~result["rest_matches"]
        )
        .withColumn("text", cleaned_text)
        .drop(temp_col)
    )
