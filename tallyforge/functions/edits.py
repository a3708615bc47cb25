"""Edit distances, and blocking signatures for finding similar words with an equi-join."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    ceil,
    coalesce,
    concat,
    encode,
    flatten,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    log2,
    overlay,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

# Words up to this length use deletion variants as signatures, which are highly selective.
# Longer words would generate too many variants, so they use segments instead.
SHORT_WORD_LENGTH = 16
# Above this length, quadratic-time algorithms are too expensive.
LONG_WORD_LENGTH = 500
# Edit limit to try for very long words before falling back to the full Levenshtein computation.
_EXPECTED_MAX_EDITS = 8
_BYTES_PER_CHAR = 4


def delete_char_at(word: Column, position: Column) -> Column:
    """Remove the character at the 1-based `position`."""
    return overlay(word, lit(""), position, lit(1))


def edit_distance(a: Column, b: Column, limit: int | None = None) -> Column:
    """Return the Levenshtein distance, or -1 above `limit`. Fast for very long, similar words."""
    builtin_distance = levenshtein(a, b, limit)
    if limit is None:
        long_word_distance = coalesce(
            diagonal_edit_distance(a, b, _EXPECTED_MAX_EDITS), builtin_distance
        )
    else:
        long_word_distance = coalesce(diagonal_edit_distance(a, b, limit), lit(-1))
    return when(
        (F.length(a) > LONG_WORD_LENGTH) & (F.length(b) > LONG_WORD_LENGTH),
        long_word_distance,
    ).otherwise(builtin_distance)


def diagonal_edit_distance(a: Column, b: Column, limit: int) -> Column:
    """Compute the edit distance in near-linear time, returning null if it exceeds `limit`.

    For each diagonal (offset of `b` against `a`), track the furthest position in `a` reachable with
    the current edit count (Ukkonen, "Algorithms for Approximate String Matching", 1985). Binary
    search then extends the match. Words are encoded as UTF-32 for constant-time indexing.
    """
    encoded = struct(encode(a, "UTF-32").alias("a"), encode(b, "UTF-32").alias("b"))
    return transform(
        array(encoded),
        lambda pair: _diagonal_edit_distance(pair["a"], pair["b"], limit),
    )[0]


def _diagonal_edit_distance(a: Column, b: Column, limit: int) -> Column:
    len_a, len_b = ((F.length(word) / _BYTES_PER_CHAR).cast("int") for word in (a, b))
    exponents = sequence(ceil(log2(len_a + 1)), lit(0))
    steps = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))

    def slice_chars(word: Column, start: Column, length: Column) -> Column:
        return word.substr(start * _BYTES_PER_CHAR + 1, length * _BYTES_PER_CHAR)

    def advance_state(state: Column, num_edits: Column) -> Column:
        def advance_diagonal(prev_reach: Column, index: Column) -> Column:
            diagonal = index - limit
            end = least(len_a, len_b - diagonal)

            def extend_match(pos: Column, step: Column) -> Column:
                is_match = slice_chars(a, pos, step) == slice_chars(
                    b, pos + diagonal, step
                )
                return when((pos + step <= end) & is_match, pos + step).otherwise(pos)

            inserted = get(state["reach"], index - 1)
            deleted = get(state["reach"], index + 1)
            start = least(greatest(prev_reach + 1, inserted, deleted + 1, lit(0)), end)
            is_reachable = (F.abs(diagonal) <= num_edits) & diagonal.between(
                -len_a, len_b
            )
            return when(is_reachable, aggregate(steps, start, extend_match))

        reach = transform(state["reach"], advance_diagonal).alias("reach")
        return when(is_done(state), state).otherwise(
            struct(num_edits.alias("edits"), reach)
        )

    def is_done(state: Column) -> Column:
        return get(state["reach"], len_b - len_a + limit) == len_a

    initial_reach = array_repeat(lit(None).cast("int"), 2 * limit + 1)
    return aggregate(
        sequence(lit(0), lit(limit)),
        struct(lit(0).alias("edits"), initial_reach.alias("reach")),
        advance_state,
        lambda state: when(is_done(state), state["edits"]),
    )


def edit_signatures(word: Column, max_edits: int, allowed_edits: Column) -> Column:
    """Return an array of (`signature`, `as_longer`) structs, bounded in size for any word length.

    `allowed_edits` is the edit threshold for this word's length. It is at most `max_edits` and
    grows by at most one per character. Two words within the longer word's threshold always share a
    signature that the longer word flags `as_longer`. The threshold leaves short words enough
    characters for their signatures to stay selective.
    """
    length = F.length(word)
    min_length = greatest(length - allowed_edits, lit(0))

    def to_signature(variant: Column) -> Column:
        return _signature_struct(xxhash64(variant), F.length(variant) == min_length)

    variants = F.filter(
        _deletion_variants(word, max_edits), lambda v: F.length(v) >= min_length
    )
    deletion_signatures = when(
        length <= SHORT_WORD_LENGTH, transform(variants, to_signature)
    )
    match_lengths = F.filter(
        sequence(length, length + max_edits), lambda n: n > SHORT_WORD_LENGTH
    )
    segment_signatures = flatten(
        transform(match_lengths, lambda n: _candidate_segments(word, n, max_edits))
    )
    return concat(deletion_signatures.otherwise(array()), segment_signatures)


def _signature_struct(signature: Column, as_longer: Column) -> Column:
    return struct(signature.alias("signature"), as_longer.alias("as_longer"))


def _deletion_variants(word: Column, max_deletions: int) -> Column:
    """Return the distinct strings formed by deleting up to `max_deletions` characters.

    Each edit removes at most one of the longer word's characters from the common subsequence.
    """

    def expand_deletions(text: Column) -> Column:
        # Deleting past the end is a no-op, which keeps the original text in the result.
        positions = sequence(lit(1), F.length(text) + 1)
        return transform(positions, lambda position: delete_char_at(text, position))

    variants = array(word)
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, expand_deletions)))
    return variants


def _candidate_segments(word: Column, match_length: Column, max_edits: int) -> Column:
    """Return signatures of substrings that could be a segment of a word of `match_length`.

    That word is split into `max_edits` + 1 segments, so `max_edits` edits leave at least one
    segment intact and shift it by at most `max_edits` positions.
    """

    def build_signatures(segment: Column) -> Column:
        start, end = (
            (match_length * k / (max_edits + 1)).cast("int")
            for k in (segment, segment + 1)
        )
        return transform(
            sequence(greatest(start - max_edits, lit(0)), start + max_edits),
            lambda offset: _signature_struct(
                xxhash64(match_length, segment, word.substr(offset + 1, end - start)),
                (offset == start) & (match_length == F.length(word)),
            ),
        )

    return flatten(transform(sequence(lit(0), lit(max_edits)), build_signatures))
