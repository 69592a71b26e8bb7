"""Licence notices in texts, found through a positional index of each template's rarest words.

A word of the index, met at some place of a text, says where each template that holds it would have to begin.
Where two words agree on a template and a beginning, its key phrases are checked and the rest of it is scored.
The index is a constant of the plan and all steps are array functions on one row, so nothing is shuffled.
"""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    flatten,
    floor,
    forall,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.llm.expressions import (
    ascii_lower,
    let,
    with_column_computed_once,
    extract_words,
)
from tillbook.llm.license_templates import TEMPLATES, Template

# Words are letters, digits, and all that is not ASCII. The other characters are listed one by one: Java looks such
# a list up in a table, whereas it tests ranges one after the other, through a chain of calls for every character.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
LICENSE_WORD_PATTERN = f"[^{_SEPARATORS}]+"

_TEMPLATE_TYPE = """struct<
    name: string, label: string, quorum: int,
    phrases: array<struct<offset: int, words: array<string>>>,
    words: array<struct<offset: int, word: string, idf: double>>, total_idf: double>"""


def with_licenses(
    docs: DataFrame,
    output: str = "licenses",
    templates: Sequence[Template] = TEMPLATES,
    rare_words: int = 8,
    slack: int = 3,
    min_score: float = 0.7,
) -> DataFrame:
    """Add the struct ``output``: the ``n_words`` of ``text``, and all its ``matches`` in order.

    A match has a ``template`` name and ``label``, the word at which its first key phrase starts (``start``, from
    0), and a ``score``: the share of the template's words, weighted by IDF, that stand within ``slack`` words of
    their place. Each template is indexed by up to ``rare_words`` words. Case of A to Z and punctuation are ignored.

    Texts are scanned whole, in time linear in their length; null and empty ones have no words. Overlapping
    matches of different templates are all kept. Every row stays, repeated or not, with all its columns except
    one that is itself called ``output``.
    """
    index = _TemplateIndex(templates, rare_words)

    def scan(words: Column) -> Column:
        aligned = transform(
            index.candidates(words),
            lambda placing: _align_candidate(index, words, placing, slack),
        )
        placings = array_distinct(array_compact(aligned))
        scored = transform(
            placings, lambda placing: _verify_candidate(index, words, placing, slack)
        )
        matches = sort_array(
            F.filter(scored, lambda match: match["score"] >= min_score)
        )
        return struct(
            size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    return with_column_computed_once(
        docs,
        output,
        let(extract_words(ascii_lower("text"), LICENSE_WORD_PATTERN), scan),
    )


class _TemplateIndex:
    """The templates and their postings as literals.

    A *placing* is a template laid on a text: one number, its first word's place times the number of templates,
    plus the template's number. A posting is what to add to a word's place, on that scale, to get a placing.
    """

    def __init__(self, templates: Sequence[Template], rare_words: int):
        parsed = [_parse_template(template) for template in templates]
        frequency = Counter(word for words, _ in parsed for word in set(words))
        self.size = len(templates)
        postings, entries = defaultdict(list), []
        for number, (template, (words, phrases)) in enumerate(zip(templates, parsed)):
            idf = [math.log(1 + self.size / frequency[word]) for word in words]
            rarest_first = sorted(
                range(len(words)),
                key=lambda offset: (-idf[offset], -len(words[offset])),
            )
            for offset in rarest_first[: max(2, min(rare_words, len(words) // 3))]:
                postings[words[offset]].append(number - offset * self.size)
            entries.append(
                {
                    "name": template.name,
                    "label": template.label,
                    "quorum": min(2, len(words)),
                    "phrases": phrases,
                    "words": [
                        {"offset": at, "word": word, "idf": idf[at]}
                        for at, word in enumerate(words)
                    ],
                    "total_idf": sum(idf),
                }
            )
        self._rare_words = list(postings)
        self._postings = from_json(
            lit(json.dumps(postings)), "map<string, array<long>>"
        )
        self._templates = from_json(
            lit(json.dumps(entries)), f"array<{_TEMPLATE_TYPE}>"
        )

    def template(self, placing: Column) -> Column:
        return self._templates[pmod(placing, self.size).cast("int")]

    def origin(self, placing: Column) -> Column:
        return floor(placing / self.size).cast("int")

    def candidates(self, words: Column) -> Column:
        """The placings on which enough postings agree: in sorted order, those that come again right away."""
        places = F.filter(
            sequence(lit(0), size(words)),
            lambda place: get(words, place).isin(self._rare_words),
        )

        def proposed(place: Column) -> Column:
            return transform(
                self._postings[words[place]],
                lambda posting: place.cast("long") * self.size + posting,
            )

        def agreed(votes: Column) -> Column:
            return F.filter(
                votes,
                lambda vote, at: get(votes, at + self.template(vote)["quorum"] - 1)
                == vote,
            )

        return array_distinct(
            let(sort_array(flatten(transform(places, proposed))), agreed)
        )


def _parse_template(template: Template) -> tuple[list[str], list[dict]]:
    """A template's words, and the offset and words of each key phrase."""
    words, phrases = [], []
    for number, piece in enumerate(
        re.split(r"\{\{|\}\}", template.text.encode().lower().decode())
    ):
        found = re.findall(LICENSE_WORD_PATTERN, piece)
        if number % 2 and found:
            phrases.append({"offset": len(words), "words": found})
        words += found
    if not phrases:
        raise ValueError(f"template {template.name} has no key phrase")
    return words, phrases


def _phrase_displacement(
    words: Column, origin: Column, phrase: Column, slack: int
) -> Column:
    """How far from its expected place a phrase stands; null if it is not within ``slack`` words."""

    def stands_there(shift: Column) -> Column:
        place = origin + phrase["offset"] + shift
        return when(
            place >= 0,
            F.slice(words, place + 1, size(phrase["words"])) == phrase["words"],
        )

    return get(
        F.filter(lit(sorted(range(-slack, slack + 1), key=abs)), stands_there), 0
    )


def _align_candidate(
    index: _TemplateIndex, words: Column, placing: Column, slack: int
) -> Column:
    """Move a placing onto its first key phrase, so that one notice is found once; null without that phrase."""
    return (
        placing
        + _phrase_displacement(
            words, index.origin(placing), index.template(placing)["phrases"][0], slack
        )
        * index.size
    )


def _verify_candidate(
    index: _TemplateIndex, words: Column, placing: Column, slack: int
) -> Column:
    """The match for a placing; null unless all key phrases are there."""
    template = index.template(placing)
    origin = index.origin(placing)

    def add_if_absent(missed: Column, wanted: Column) -> Column:
        place = origin + wanted["offset"]
        nearby = array(
            *[get(words, place + shift) for shift in range(-slack, slack + 1)]
        )
        return missed + when(array_contains(nearby, wanted["word"]), 0.0).otherwise(
            wanted["idf"]
        )

    match = struct(
        (origin + template["phrases"][0]["offset"]).cast("long").alias("start"),
        template["name"].alias("template"),
        template["label"].alias("label"),
        (
            1
            - aggregate(template["words"], lit(0.0), add_if_absent)
            / template["total_idf"]
        ).alias("score"),
    )
    return when(
        forall(
            template["phrases"],
            lambda phrase: _phrase_displacement(
                words, origin, phrase, slack
            ).isNotNull(),
        ),
        match,
    )
