"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using native column expressions.

Each n-gram of ``ngram_size`` words gets a Karp-Rabin hash. The minimum of each sliding window of ``window`` hashes is
selected along with its position, taking the rightmost on ties. Two texts that share ``ngram_size + window - 1``
consecutive words therefore share a selected hash, whose positions locate the match. Matches shorter than
``ngram_size`` words are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from strayfinder.llm.expressions import evaluate_once, text_or_empty

GRAM_WORDS = 5
WINDOW = 8

# Thai, Japanese and Chinese are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
# Any other run of non-whitespace characters is split into words of at most 24 characters.
_WORD = rf"[^\s{_UNSPACED_SCRIPTS}]{{1,24}}|\S"

# The largest prime below 2**32, and a base small enough that no product overflows 64 bits.
MODULUS = 4_294_967_291
BASE = 1_000_000_007
_POSITION_BITS = 31
_MAX_POSITION = 2**_POSITION_BITS - 1


def winnow(
    text: Column | str, ngram_size: int = GRAM_WORDS, window: int = WINDOW
) -> Column:
    """Compute a text's fingerprint: an array of ``hash`` and ``position`` (0-based word index), ordered by position.

    Case and the amount of whitespace are ignored. Null text, or text with no words, has an empty fingerprint.
    Text shorter than one n-gram or window uses a single truncated one. The cost is linear in the text's length.
    """
    if ngram_size < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")
    words = regexp_extract_all(lower(text_or_empty(text)), lit(_WORD), 0)
    word_hashes = transform(words, lambda word: pmod(xxhash64(word), lit(MODULUS)))
    return select_minima(
        evaluate_once(word_hashes, lambda hashes: _gram_hashes(hashes, ngram_size)),
        window,
    )


def select_minima(hashes: Column, window: int) -> Column:
    """Select the rightmost minimum of each sliding window, deduplicated by position. Hashes must be below 2**32."""
    # Pack hash (ascending) and position (descending) into one integer, so the minimum is the rightmost on ties.
    sort_keys = transform(
        hashes,
        lambda value, index: shiftleft(value, _POSITION_BITS) + (_MAX_POSITION - index),
    )
    current_window = 1
    while current_window < window:
        step = min(current_window, window - current_window)
        sort_keys = _widen_windows(sort_keys, step)
        current_window += step
    return transform(
        array_distinct(sort_keys),
        lambda sort_key: struct(
            shiftright(sort_key, _POSITION_BITS).alias("hash"),
            (_MAX_POSITION - sort_key.bitwiseAND(_MAX_POSITION))
            .cast("int")
            .alias("position"),
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    num_shared = size(array_intersect(left["hash"], right["hash"]))
    return coalesce(
        try_divide(num_shared, size(array_union(left["hash"], right["hash"]))), lit(1.0)
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``HASH:position`` entries, with the hashes in hexadecimal."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws(":", F.hex(entry["hash"]), entry["position"]),
    )
    return array_join(entries, ",")


def _gram_hashes(word_hashes: Column, ngram_size: int) -> Column:
    """Compute the Karp-Rabin hashes of all n-grams together, extending each by one word per step."""
    count = greatest(size(word_hashes) - ngram_size + 1, lit(1))
    hashes = F.slice(word_hashes, 1, count)
    for offset in range(1, ngram_size):
        next_word_hashes = F.slice(word_hashes, offset + 1, count)
        hashes = zip_with(
            hashes,
            next_word_hashes,
            lambda acc, x: coalesce((acc * BASE + x) % MODULUS, acc),
        )
    return hashes


def _widen_windows(minima: Column, step: int) -> Column:
    """Combine sliding-window minima into the minima of windows that are ``step`` elements wider."""

    def combine(values: Column) -> Column:
        count = greatest(size(values) - step, lit(1))
        shifted = F.slice(values, greatest(size(values) - count + 1, lit(1)), count)
        return zip_with(
            F.slice(values, 1, count), shifted, lambda left, right: least(left, right)
        )

    return evaluate_once(minima, combine)
