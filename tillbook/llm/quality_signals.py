"""Text quality signals, computed over the full text with Spark array functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tillbook.llm.expressions import (
    WORD_PATTERN,
    let,
    empty_if_null,
    unique_column_name,
    with_column_computed_once,
    extract_words,
)

WINDOW_WORDS = 3

# These characters make up most of a typical text and are in no counted class, so they are stripped once up front.
_PLAIN_RUN = f"[{string.ascii_lowercase}{string.whitespace}]+"
# A window key packs the hash of its words into the high bits and its start offset into this many low bits.
_START_BITS = 31


def with_signals(docs: DataFrame, output: str) -> DataFrame:
    """Add an ``output`` struct of quality counts computed from ``text``. All counts are 0 for a null text.

    ``n_words`` counts words split on ASCII whitespace, and ``word_chars`` counts their code points. Of those,
    ``n_symbols`` counts ``#*$%&|<>``, ``n_capitals`` uppercase letters, and ``n_non_letters`` anything that is not
    a letter or mark. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a three-word window that occurs more than once.
    """
    # Expressions inside higher-order functions are interpreted, so steps that support codegen get their own columns.
    temp_cols = [
        unique_column_name(docs, f"{output}_{suffix}")
        for suffix in ("words", "keys", "lines", "marked")
    ]
    words, keys, lines, stripped_text = map(col, temp_cols)
    temp_exprs = [
        extract_words("text"),
        sort_array(_window_keys(words)),
        F.filter(
            split(empty_if_null("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
        regexp_replace(empty_if_null("text"), _PLAIN_RUN, ""),
    ]
    for col_name, expr in zip(temp_cols, temp_exprs):
        docs = docs.withColumn(col_name, expr)
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _length_without(stripped_text, "[^#*$%&|<>]+"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(
            _find_repeated_window_starts(words, _find_duplicate_hash_starts(keys)),
            _count_covered_words,
        ),
        "n_lines": size(lines),
        "n_capitals": _length_without(stripped_text, r"\P{Lu}+"),
        "n_non_letters": _length_without(stripped_text, r"[\p{L}\p{M}]+"),
    }
    signals = struct(
        *[count.cast("long").alias(name) for name, count in counts.items()]
    )
    return with_column_computed_once(docs, output, signals).drop(*temp_cols)


def _length_without(text: Column, pattern: str) -> Column:
    return length(regexp_replace(text, pattern, ""))


def _window_keys(words: Column) -> Column:
    def build_key(first_word: Column, start: Column) -> Column:
        next_words = [words[start + offset] for offset in range(1, WINDOW_WORDS)]
        return shiftleft(xxhash64(first_word, *next_words), _START_BITS).bitwiseOR(
            start
        )

    return transform(
        F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0))), build_key
    )


def _find_duplicate_hash_starts(sorted_keys: Column) -> Column:
    """Return the start offsets of keys with a duplicate hash: all repeated windows, plus rare hash collisions."""

    def matches_previous_hash(index: Column) -> Column:
        return (
            shiftright(
                get(sorted_keys, index).bitwiseXOR(get(sorted_keys, index - 1)),
                _START_BITS,
            )
            == 0
        )

    duplicate_indices = F.filter(
        sequence(lit(0), size(sorted_keys)), matches_previous_hash
    )
    key_pairs = transform(
        duplicate_indices,
        lambda index: array(sorted_keys[index - 1], sorted_keys[index]),
    )
    return transform(
        array_distinct(flatten(key_pairs)),
        lambda key: key.bitwiseAND(2**_START_BITS - 1).cast("int"),
    )


def _find_repeated_window_starts(words: Column, starts: Column) -> Column:
    """Return the sorted ``starts`` whose window has an exact duplicate. Sorting by text makes duplicates adjacent."""

    def build_window(start: Column) -> Column:
        text = concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        )
        return struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            return (window["text"] == get(sorted_windows, index - 1)["text"]) | (
                window["text"] == get(sorted_windows, index + 1)["text"]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    return let(sort_array(transform(starts, build_window)), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)
