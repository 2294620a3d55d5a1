"""Detect person names using corpus-wide word usage statistics.

Capitalized words after a title or a common given name are treated as a name. Other runs of
capitalized words, and "Surname, Given" patterns, are only candidates. They are accepted if their
words rarely appear in lowercase and they are rarely used to refer to a place or thing.

Texts are scanned twice and never shuffled. Mentions and words are pre-aggregated before the
shuffle, so frequent values do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.llm.expressions import is_full_match, extract_matches
from tossup.llm.name_lists import (
    NON_PERSON_CUES,
    GIVEN_NAMES,
    COMMON_WORDS,
    PARTICLES,
    TITLES,
)
from tossup.operators.bloom import might_match
from tossup.operators.reshape import create_parameter_table
from tossup.sources.scratch import materialize

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
# A word starting with an uppercase letter, e.g. Quill, QUILL or McAdam.
CAPITALIZED = r"\p{Lu}[\p{L}\p{M}]{1,40}+"

_KNOWN_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_GIVEN = f"(?:{'|'.join([*_KNOWN_GIVEN_NAMES, *map(str.upper, _KNOWN_GIVEN_NAMES)])})"
# An uppercase title without a period is more likely an acronym, as in MS DOS.
_TITLE = rf"(?:(?:{'|'.join(TITLES)})\.?|(?:{'|'.join(TITLES).upper()})\.|MRS?)"
_PARTICLE = f"(?:{'|'.join(PARTICLES)})"
_NAME = rf"(?:[OD]['’])?{CAPITALIZED}(?:-{CAPITALIZED})?"
_NAME_CONNECTOR = rf"(?: \p{{Lu}}\.){{0,2}}(?: {_PARTICLE})?"
# Stop matching at the start of another person's name or an email address.
_NEXT_NAME = (
    rf"{_NAME_CONNECTOR} (?!(?:{_TITLE}|{_GIVEN}) \p{{Lu}}|[^\s@]{{1,64}}+@){_NAME}"
)
# This lookahead is only a performance optimization.
_TWO_CAPITALS = r"(?=\p{Lu}[\p{L}\p{M}'’-]{1,60}+[.,]? (?:\p{Ll}{2,3} ){0,2}\p{Lu})"

# A title or a known given name, followed by up to three more names.
PERSON = (
    rf"{_TWO_CAPITALS}(?:{_TITLE}|{_GIVEN})(?: (?:{_TITLE}|{_GIVEN})){{0,3}}"
    rf"{_NAME_CONNECTOR} {_NAME}(?:{_NEXT_NAME}){{0,2}}"
)
# The non-identifying parts of a name.
TITLE_OR_PARTICLE = "|".join(
    [*TITLES, *map(str.upper, TITLES), *sorted({*" ".join(PARTICLES).split()})]
)

_SURNAME_FIRST = rf"{_NAME}, {_GIVEN}(?! \p{{Lu}}\p{{L}})"
_CANDIDATE = (
    rf"{_TWO_CAPITALS}(?:{PERSON}|{_SURNAME_FIRST}|{_NAME}(?:{_NEXT_NAME}){{1,5}})"
)
_NON_PERSON_PREFIX = (
    f"(?:{'|'.join([*NON_PERSON_CUES, *map(str.title, NON_PERSON_CUES)])}) "
)
_MAX_NAME_WORDS = 4
# A word is common if it has more than one lowercase use per this many texts that use it in a name.
_NAME_MENTIONS_PER_COMMON_USE = 10


def find_names(texts: DataFrame) -> DataFrame:
    """Return each word used in a person's name in ``text``, lowercased as ``identity``.

    Known given names are always included. ``is_ordinary`` flags ambiguous words such as May or
    Brown, which cannot be treated as a name in every context.
    """
    candidates = materialize(_candidates(texts))
    words = candidates.select("*", F.posexplode("words").alias("place", "identity"))
    known_names = create_parameter_table(
        texts.sparkSession,
        [{"identity": name.lower()} for name in _KNOWN_GIVEN_NAMES],
        "identity string",
    )
    mentions = words.select("identity", "mentions").unionByName(
        known_names, allowMissingColumns=True
    )
    word_flags = materialize(_flag_common_words(texts, mentions))

    # Only the first word may be a common word, since it could be capitalized to start a sentence.
    is_rare = "NOT is_ordinary"
    is_name = f"count_if({is_rare}) >= 2 AND bool_and({is_rare} OR place = 0)"
    accepted = (
        words.join(word_flags, "identity")
        .groupBy("words", "is_sure")
        .agg(
            F.expr(f"is_sure OR ({is_name}) AS is_name"),
            F.expr(
                f"collect_list(identity) FILTER (WHERE is_sure OR {is_rare}) AS names"
            ),
        )
        .filter("is_name")
        .selectExpr("explode(names) AS identity")
    )
    return materialize(
        accepted.union(known_names).distinct().join(word_flags, "identity")
    )


def _candidates(texts: DataFrame) -> DataFrame:
    """Extract candidate names as ``words``, with an ``is_sure`` flag and a ``mentions`` count."""
    prefix = rf"(?=\p{{L}}{{1,10}}+ \p{{Lu}}){_NON_PERSON_PREFIX}"
    pattern = f"{WORD_START}(?:{prefix})?{_CANDIDATE}{WORD_END}"
    distinct_matches = F.array_distinct(extract_matches(F.col("text"), pattern))
    matches = texts.select(F.explode(distinct_matches).alias("found"))
    name = F.regexp_replace("found", rf"^{_NON_PERSON_PREFIX}(?=\S+ )", "")
    return (
        matches.groupBy("found")
        .count()
        .groupBy(
            _name_words(name).alias("words"),
            is_full_match(PERSON, name).alias("is_sure"),
        )
        .agg(
            F.sum("count").alias("mentions"),
            F.sum(F.when(name != F.col("found"), F.col("count")).otherwise(0)).alias(
                "as_thing"
            ),
        )
        .filter(
            f"is_sure OR (3 * as_thing < mentions AND size(words) <= {_MAX_NAME_WORDS})"
        )
        .drop("as_thing")
    )


def _name_words(name: Column) -> Column:
    words = F.filter(
        extract_matches(name, CAPITALIZED),
        lambda word: ~is_full_match(TITLE_OR_PARTICLE, word),
    )
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))


def _flag_common_words(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Flag the common words in ``mentions``, ignoring occurrences in email addresses and URLs."""
    lowercase_pattern = r"(?<!\S)\p{Ll}{2,41}+(?![\p{L}\p{N}@_]|[.-][\p{L}\p{N}])"
    lowercase_uses = (
        texts.select(
            F.explode(extract_matches(F.col("text"), lowercase_pattern)).alias(
                "identity"
            )
        )
        .filter(might_match(mentions.select("identity")))
        .selectExpr("identity", "1L AS uses")
    )
    is_common = F.zeroifnull(
        F.sum("uses")
    ) * _NAME_MENTIONS_PER_COMMON_USE > F.zeroifnull(F.sum("mentions"))
    return (
        mentions.unionByName(lowercase_uses, allowMissingColumns=True)
        .groupBy("identity")
        .agg((is_common | F.col("identity").isin(COMMON_WORDS)).alias("is_ordinary"))
    )
