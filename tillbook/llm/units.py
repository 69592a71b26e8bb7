"""Units for measuring and slicing documents during mixing and packing: words or token ids."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    flatten,
    transform,
)

from tillbook.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    let,
    empty_if_null,
    extract_words,
)


@dataclass(frozen=True)
class Words:
    """Words in a text ``column``, split on ASCII whitespace."""

    column: str = "text"

    def content(self) -> Column:
        """Return the text, treating null as an empty string."""
        return empty_if_null(self.column)

    def size(self) -> Column:
        """Return the word count."""
        return F.size(extract_words(self.column))

    def cut(self, content: Column, spans: Column) -> Column:
        """Extract each span's text. Trailing whitespace is preserved, so adjacent spans concatenate losslessly."""
        words = extract_words(
            content,
            rf"(?:\A{WHITESPACE_PATTERN}++)?{WORD_PATTERN}{WHITESPACE_PATTERN}*",
        )
        return let(
            words,
            lambda word_array: transform(
                spans, lambda span: array_join(_slice(word_array, span), "")
            ),
        )

    def join(self, chunks: Column) -> Column:
        """Concatenate the chunks of a text."""
        return array_join(chunks, "")


@dataclass(frozen=True)
class Tokens:
    """Token ids in an array ``column``. If an end-of-text token is needed, the array must already include it."""

    column: str = "tokens"

    def content(self) -> Column:
        """Return the non-null token ids, treating a null array as empty."""
        return coalesce(array_compact(self.column), array())

    def size(self) -> Column:
        """Return the token count."""
        return F.size(self.content())

    def cut(self, content: Column, spans: Column) -> Column:
        """Extract each span's token ids."""
        return transform(spans, lambda span: _slice(content, span))

    def join(self, chunks: Column) -> Column:
        """Concatenate arrays of token ids."""
        return flatten(chunks)


Unit = Words | Tokens
WORDS = Words()


def _slice(elements: Column, span: Column) -> Column:
    return F.slice(elements, span["start"] + 1, span["length"])
