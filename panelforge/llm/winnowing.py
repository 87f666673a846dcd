"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for each n-gram of ``gram_size`` tokens. The minimum of each ``window``
of consecutive hashes is kept with its position, choosing the rightmost on ties. Two texts sharing
a passage of ``guarantee`` tokens therefore share a hash located in that passage, while matches
shorter than ``gram_size`` tokens are never detected. Everything runs per row in SQL array functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

# Tokens are runs of letters and digits. In Thai, kana and Chinese script, each character is a token.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
WORD_PATTERN = (
    rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+|[{_UNSPACED_SCRIPTS}]"
)
CHARACTER_PATTERN = r"[\p{L}\p{N}]"


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme. Tokens are the matches of a Java regex in the lowercased text."""

    gram_size: int = 4
    window: int = 8
    token_pattern: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.gram_size < 64 or self.window < 1:
            raise ValueError("gram_size must be from 1 to 63, and window at least 1")

    @property
    def guarantee(self) -> int:
        """The minimum match length, in tokens, that is guaranteed to be detected."""
        return self.gram_size + self.window - 1

    def fingerprint(self, text: Column) -> Column:
        """Return an array of selected (``hash``, ``position``) structs, by 0-based token position.

        Text shorter than an n-gram is padded, and text shorter than a window counts as one window.
        Null text or text without tokens yields an empty array. Runtime is linear in text length.
        """
        tokens = regexp_extract_all(
            lower(coalesce(text, lit(""))), lit(self.token_pattern), 0
        )
        token_hashes = transform(tokens, lambda token: xxhash64(token))
        return _let(
            _fold_sliding_windows(token_hashes, self.gram_size, _roll_hash),
            self._winnow,
        )

    def _winnow(self, hashes: Column) -> Column:
        def argmin(left: Column, right: Column, _: int) -> Column:
            return when(hashes[right] <= hashes[left], right).otherwise(left)

        positions = transform(hashes, lambda _, position: position)
        selected = array_distinct(_fold_sliding_windows(positions, self.window, argmin))
        return transform(
            selected, lambda i: struct(hashes[i].alias("hash"), i.alias("position"))
        )


def with_fingerprints(
    documents: DataFrame, scheme: Winnowing | None = None
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed over each row's full ``text``.

    Rows are processed independently, so duplicate rows, null ids and other columns are preserved.
    Empty input produces empty output. Null or empty text gets an empty fingerprint.
    """
    return documents.withColumn(
        "fingerprint", (scheme or Winnowing()).fingerprint(col("text"))
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(array_intersect(left["hash"], right["hash"]))
    union_size = F.size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return the first position of each shared hash in the ``left`` and ``right`` texts."""

    def tag_side(fingerprint: Column, sign: int) -> Column:
        # Sorting puts a hash's first left position directly before its first right position.
        def encode_entry(entry: Column) -> Column:
            return struct(
                entry.hash.alias("hash"), (sign * (entry.position + 1)).alias("at")
            )

        return transform(fingerprint, encode_entry)

    def find_matches(entries: Column) -> Column:
        def match_pair(a: Column, b: Column) -> Column:
            positions = struct((-a.at - 1).alias("left"), (b.at - 1).alias("right"))
            return when((a.hash == b.hash) & (a.at < 0) & (b.at > 0), positions)

        return array_compact(
            zip_with(entries, F.slice(entries, 2, F.size(entries)), match_pair)
        )

    return sort_array(
        _let(sort_array(concat(tag_side(left, -1), tag_side(right, 1))), find_matches)
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries with hexadecimal hashes."""
    entries = transform(
        fingerprint, lambda entry: concat_ws(":", entry.position, F.hex(entry.hash))
    )
    return array_join(entries, " ")


def _roll_hash(left: Column, right: Column, n_right: int) -> Column:
    """Extend the cyclic polynomial hash ``left`` by ``n_right`` tokens whose hash is ``right``."""
    rotated = shiftleft(left, n_right).bitwiseOR(shiftrightunsigned(left, 64 - n_right))
    return rotated.bitwiseXOR(coalesce(right, lit(0)))


def _fold_sliding_windows(
    items: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Fold each sliding window of ``width`` items, or the whole array if it is shorter.

    Array functions cannot carry state between items, so partial results are reused by doubling:
    ``combine(left, right, n_right)`` merges two adjacent windows. ``right`` is null past the end.
    """

    def fold_windows(values: Column, size: int) -> Column:
        def merge(left: Column, n_left: int, right: Column, n_right: int) -> Column:
            return transform(
                left, lambda acc, i: combine(acc, get(right, i + n_left), n_right)
            )

        if size == 1:
            return values
        if size % 2:
            return merge(fold_windows(values, size - 1), size - 1, values, 1)
        half = size // 2
        return _let(
            fold_windows(values, half), lambda halves: merge(halves, half, halves, half)
        )

    def fold_full_windows(values: Column) -> Column:
        return F.slice(
            fold_windows(values, width), 1, greatest(F.size(values) - width + 1, lit(1))
        )

    return _let(items, fold_full_windows)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-item evaluation in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]
