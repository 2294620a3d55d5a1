"""Pseudonymize PII with keyed surrogates of the same type, using only built-in Spark functions.

Each distinct entity in the corpus gets a surrogate derived from a secret key. A surrogate that
collides with a real entity or another surrogate is regenerated. Distinct entities therefore stay
distinct, and all mentions of an entity get the same surrogate, regardless of document or
formatting. Given names and surnames share one entity kind, so no word of a real name appears in a
surrogate name, and names that differ by a word still differ after replacement.

Only documents with mentions are shuffled. Entities are deduplicated before surrogates are
generated, and Spark can apply skew join handling when joining them back to their mentions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tossup.llm.entities import (
    EMAIL,
    STRUCTURED_KINDS,
    HAN_NAME,
    INITIAL,
    NAME,
    EntityKind,
    substitute_email_names,
)
from tossup.llm.expressions import (
    case_when,
    is_full_match,
    let,
    extract_matches,
    row_struct,
)
from tossup.llm.people import (
    CAPITALIZED,
    TITLE_OR_PARTICLE,
    PERSON,
    WORD_END,
    WORD_START,
    find_names,
)
from tossup.operators.bloom import might_match
from tossup.operators.columns import with_costly_column
from tossup.sources.scratch import materialize, materialize_with

_FULL_SPAN_KINDS = (*STRUCTURED_KINDS, HAN_NAME)
_ALTERNATIVES = "|".join(
    [*(kind.pattern for kind in STRUCTURED_KINDS), PERSON, CAPITALIZED]
)
# Optimization only: a lowercase word followed by a space and a letter cannot start a match.
_NO_PLAIN_WORD = r"(?=[\p{L}\p{N}+(])(?!\p{Ll}++[.,]? \p{L})"
# Matches any replacement candidate. Chinese has no spaces, so Han names need no word boundaries.
_SPAN = f"{WORD_START}{_NO_PLAIN_WORD}(?:{_ALTERNATIVES}){WORD_END}|{HAN_NAME.pattern}"
_SENTENCE_START = r"(?:^|[.!?:\n])[^\p{L}\p{N}]*\z"
_CONTEXT_CHARS = 40
_ENTITY_COLUMNS = ["kind", "identity"]
_MAX_ATTEMPTS = 64


def replace_entities(docs_df: DataFrame, secret_key: str) -> DataFrame:
    """Replace the PII in ``text``, returning ``row`` and ``replacements`` for each input row.

    ``row`` is the input row as a struct, with ``text`` rewritten and other columns preserved.
    ``replacements`` lists the ``kind`` and ``surrogate`` of each replacement, in order; the
    original values are not included in the output.

    E-mail, IP and MAC addresses, phone, card, social security and bank account numbers, and
    credentials are detected by format; the short and full forms of an IPv6 address are separate
    entities. Person names are detected by `find_names`, and each word of a name is then replaced
    wherever it appears capitalized or in an e-mail address, in any document. A name that is also a
    common word is replaced only within a full name, and elsewhere in that document when it does not
    start a sentence.

    Surrogates preserve gender, script, case, separators and valid check digits. Anyone with
    ``secret_key`` can test guesses about the original values, and it is visible in query plans.

    Null texts, empty texts and texts without mentions are returned unchanged with no replacements.
    Texts are scanned in full, in linear time. Duplicate rows are preserved, IDs are not used, and
    empty input returns no rows.
    """
    text = F.col("row.text")
    rows_df = with_costly_column(
        docs_df.select(row_struct(docs_df)), "text_hash", F.xxhash64(text)
    )
    names_df = find_names(rows_df.select(text))
    # Bloom filter false positives are harmless: those texts are returned unchanged.
    might_have_mentions = might_match(
        materialize(_texts_with_mentions(rows_df, names_df))
    )
    # Materialize the row IDs so they stay stable across task retries.
    candidates_df = materialize(
        rows_df.filter(might_have_mentions & text.isNotNull()).select(
            F.col("row").withField("text", F.lit("")).alias("row"),
            F.monotonically_increasing_id().alias("number"),
            extract_matches(text, _SPAN).alias("spans"),
            F.split(text, _SPAN, -1).alias("gaps"),
        )
    )
    parts_df = materialize(_parts(candidates_df, names_df))
    joined_df = parts_df.join(
        _build_surrogates(parts_df, secret_key), _ENTITY_COLUMNS, "left"
    )
    surrogate = F.coalesce("surrogate", "identity")
    formatted_surrogate = _match_format(
        surrogate, F.col("written"), F.col("identity")
    ).alias("surrogate")
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("span", "part", "kind", formatted_surrogate, "tail"))
    )
    replacements_df = joined_df.groupBy("number").agg(sorted_parts.alias("parts"))
    unchanged_df = rows_df.filter(~might_have_mentions | text.isNull()).select(
        "row", F.array()
    )
    return _rewrite_texts(candidates_df.join(replacements_df, "number", "left")).union(
        unchanged_df
    )


def _texts_with_mentions(rows_df: DataFrame, names_df: DataFrame) -> DataFrame:
    spans_df = rows_df.select(
        "text_hash", F.explode(extract_matches(F.col("row.text"), _SPAN)).alias("found")
    )
    return _drop_non_name_words(spans_df, names_df).select("text_hash").distinct()


def _drop_non_name_words(spans_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Drop nearly all standalone capitalized non-name words with a map-side Bloom filter."""
    normalized_df = with_costly_column(spans_df, "identity", F.lower("found"))
    is_word = is_full_match(f"(?!AKIA|ASIA|AIza){CAPITALIZED}", F.col("found"))
    return normalized_df.filter(
        ~is_word | might_match(names_df.select("identity"))
    ).drop("identity")


def _parts(candidates_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return one row per structured mention and per word of a name, with its entity key.

    Titles and particles have a null ``kind``. ``tail`` is the text before the span's next part.
    """
    span_text = F.col("found")
    mention = F.col("written")
    kind = F.col("kind")

    def with_context(span: Column, i: Column) -> Column:
        before = F.concat_ws(
            "", F.get("gaps", i - 1), F.get("spans", i - 1), F.col("gaps")[i]
        )
        before = F.right(before, F.lit(_CONTEXT_CHARS))
        return F.struct(i.alias("span"), span.alias("found"), before.alias("before"))

    spans_df = candidates_df.select(
        "number", F.inline(F.transform("spans", with_context))
    )
    span_kind = case_when(
        (is_full_match(entity_kind.pattern, span_text), entity_kind.name)
        for entity_kind in STRUCTURED_KINDS
    )
    span_kind = span_kind.when(is_full_match(r"\p{IsHan}+", span_text), HAN_NAME.name)
    spans_df = with_costly_column(
        _drop_non_name_words(spans_df, names_df), "kind", span_kind
    )
    is_valid_mention = case_when(
        (kind == entity_kind.name, entity_kind.is_meant(span_text, F.col("before")))
        for entity_kind in STRUCTURED_KINDS
        if entity_kind.is_meant
    ).when(kind.isNull(), is_full_match(f"{PERSON}|{CAPITALIZED}", span_text))

    words = F.split(span_text, r"(?<![\p{L}\p{M}]|^)(?=\p{L})")
    tokens = F.posexplode(F.when(kind.isNull(), words).otherwise(F.array(span_text)))
    letters = F.when(kind.isNull(), F.regexp_extract("piece", r"[\p{L}\p{M}]+", 0))
    word_kind = F.when(F.length(mention) == 1, INITIAL.name).when(
        ~is_full_match(TITLE_OR_PARTICLE, mention), NAME.name
    )
    unformatted = case_when(
        (kind == entity_kind.name, F.regexp_replace(mention, entity_kind.layout, ""))
        for entity_kind in STRUCTURED_KINDS
    )
    parts_df = (
        spans_df.filter(F.coalesce(is_valid_mention, F.lit(True)))
        .select("*", tokens.alias("part", "piece"))
        .withColumn("written", F.coalesce(letters, "piece"))
        .withColumn("kind", F.coalesce(kind, word_kind))
        .select(
            *["number", "span", "part", "kind", "written"],
            F.lower(F.coalesce(unformatted, mention)).alias("identity"),
            F.substr("piece", F.length(mention) + 1).alias("tail"),
            (
                (mention == span_text)
                & unformatted.isNull()
                & ~kind.eqNullSafe(HAN_NAME.name)
            ).alias("is_lone"),
            F.col("before").rlike(_SENTENCE_START).alias("opens_sentence"),
        )
    )
    has_full_name_in_doc = F.bool_or(~F.col("is_lone")).over(
        Window.partitionBy("number", *_ENTITY_COLUMNS)
    )
    return (
        # Apply the window first; after the join it would block skew handling for frequent names.
        parts_df.withColumn("is_named_here", has_full_name_in_doc)
        .join(names_df.withColumn("kind", F.lit(NAME.name)), _ENTITY_COLUMNS, "left")
        .filter(
            "NOT is_lone OR NOT is_ordinary OR (is_named_here AND NOT opens_sentence)"
        )
        .select("number", "span", "part", "written", "tail", *_ENTITY_COLUMNS)
    )


def _build_surrogates(parts_df: DataFrame, secret_key: str) -> DataFrame:
    """Map each entity to a ``surrogate``. Names go first because e-mail surrogates reuse them."""
    entities_df = materialize(parts_df.select(*_ENTITY_COLUMNS).distinct())
    names_df = entities_df.filter(F.col("kind") == NAME.name)
    name_surrogates_df = _assign_unique_surrogates(
        names_df, _generate_surrogate([NAME], secret_key)
    )

    local_part_words = extract_matches(F.substring_index("identity", "@", 1), r"\p{L}+")
    email_names_df = (
        entities_df.filter(F.col("kind") == EMAIL.name)
        .select(
            *_ENTITY_COLUMNS,
            F.explode(F.array_distinct(local_part_words)).alias("word"),
        )
        .join(name_surrogates_df.selectExpr("identity AS word", "surrogate"), "word")
        .groupBy(*_ENTITY_COLUMNS)
        .agg(F.expr("map_from_entries(collect_list(struct(word, surrogate))) AS names"))
    )
    full_span_df = entities_df.filter(
        F.col("kind").isin([kind.name for kind in _FULL_SPAN_KINDS])
    )
    identity = F.col("identity")
    name_map = F.col("names")
    surrogate_expr = let(
        _generate_surrogate(_FULL_SPAN_KINDS, secret_key),
        lambda surrogate: substitute_email_names(surrogate, identity, name_map),
    )
    full_span_surrogates_df = _assign_unique_surrogates(
        full_span_df.join(email_names_df, _ENTITY_COLUMNS, "left"), surrogate_expr
    )

    # An alphabet has no unused letters, so initials are permuted without collision checks.
    initials_df = entities_df.filter(F.col("kind") == INITIAL.name).withColumn(
        "attempt", F.lit(0)
    )
    return name_surrogates_df.union(full_span_surrogates_df).union(
        initials_df.select(*_ENTITY_COLUMNS, _generate_surrogate([INITIAL], secret_key))
    )


def _assign_unique_surrogates(
    entities_df: DataFrame, surrogate_expr: Column
) -> DataFrame:
    """Assign each entity a ``surrogate``, retrying on collisions with real or assigned values."""
    pending_df, assigned_dfs = entities_df, []
    for attempt in range(_MAX_ATTEMPTS):
        reserved_df = reduce(
            DataFrame.union,
            [df.select("kind", "surrogate") for df in assigned_dfs],
            entities_df.selectExpr("kind", "identity AS surrogate"),
        )
        collision_window = Window.partitionBy("kind", "surrogate").orderBy("identity")
        # Reserved values get a null identity in the union, so they sort first and take precedence.
        proposed_df = pending_df.withColumn("attempt", F.lit(attempt)).withColumn(
            "surrogate", surrogate_expr
        )
        combined_df = proposed_df.unionByName(reserved_df, allowMissingColumns=True)
        is_accepted = F.row_number().over(collision_window) == 1
        attempt_df, metrics = materialize_with(
            combined_df.withColumn("wins", is_accepted).filter(
                F.col("identity").isNotNull()
            ),
            F.count_if(~F.col("wins")).alias("losers"),
        )
        assigned_dfs.append(
            attempt_df.filter("wins").select(*_ENTITY_COLUMNS, "surrogate")
        )
        if not metrics["losers"]:
            return reduce(DataFrame.union, assigned_dfs)
        pending_df = attempt_df.filter("NOT wins").drop("wins", "surrogate")
    raise RuntimeError(
        "a format has too few unused values to give every entity a surrogate"
    )


def _generate_surrogate(kinds: Sequence[EntityKind], secret_key: str) -> Column:
    """Generate a candidate surrogate from a row's ``kind``, ``identity`` and ``attempt``."""
    attempt = F.col("attempt")

    def keyed_hash(value: Column) -> Column:
        inner_hash = F.sha2(
            F.concat_ws("\n", F.lit(secret_key), "kind", attempt, value), 256
        )
        return F.sha2(F.concat(F.lit(secret_key), inner_hash), 256)

    return case_when(
        (F.col("kind") == kind.name, kind.draw(F.col("identity"), keyed_hash, attempt))
        for kind in kinds
    )


def _match_format(surrogate: Column, mention: Column, identity: Column) -> Column:
    """Format the surrogate's letters and digits with the original mention's separators and case.

    Characters of the mention that precede its identity, such as a country code, are preserved. An
    e-mail surrogate keeps its own separators and copies the mention's case word by word.
    """
    surrogate_chars, identity_chars, mention_chars = (
        extract_matches(text, r"[\p{L}\p{N}]")
        for text in (surrogate, identity, mention)
    )

    def apply_format(inputs: Column) -> Column:
        last_index = F.size(inputs["slots"]) - 1

        def replace_char(separator: Column, i: Column) -> Column:
            old = F.get(inputs["slots"], i)
            surrogate_index = i - inputs["kept"]
            # If the surrogate is longer, the last position takes all its remaining characters.
            n_chars = (
                F.when(i < last_index, 1)
                .when(i == last_index, F.size(inputs["fill"]))
                .otherwise(0)
            )
            new = F.concat_ws("", F.slice(inputs["fill"], surrogate_index + 1, n_chars))
            return F.concat(
                separator,
                F.when(surrogate_index < 0, old).otherwise(_match_case(new, old)),
            )

        return F.concat_ws(
            "", F.transform(F.split(mention, r"[\p{L}\p{N}]", -1), replace_char)
        )

    prefix_length = (F.size(mention_chars) - F.size(identity_chars)).alias("kept")
    formatted_by_char = let(
        F.struct(
            surrogate_chars.alias("fill"), mention_chars.alias("slots"), prefix_length
        ),
        apply_format,
    )
    words = (extract_matches(text, r"\p{L}+|\P{L}+") for text in (surrogate, mention))
    formatted_by_word = F.concat_ws("", F.zip_with(*words, _match_case))
    return F.when(F.col("kind") == EMAIL.name, formatted_by_word).otherwise(
        formatted_by_char
    )


def _match_case(new: Column, old: Column) -> Column:
    capitalized = F.when(old == F.upper(old), F.upper(new)).otherwise(F.initcap(new))
    return F.when(old != F.lower(old), capitalized).otherwise(new)


def _rewrite_texts(candidates_df: DataFrame) -> DataFrame:
    """Rebuild each text from its gaps and spans, substituting ``parts`` for their spans."""
    parts = F.coalesce("parts", F.array())
    gaps = F.col("gaps")

    def assemble_text(segments: Column) -> Column:
        def get_preceding_text(span_index: Column, previous_part: Column) -> Column:
            start_index = F.coalesce(previous_part["span"] + 1, F.lit(0))
            return F.concat_ws(
                "",
                F.slice(segments, start_index + 1, span_index - start_index),
                gaps[span_index],
            )

        def render_part(part: Column, i: Column) -> Column:
            prefix = F.when(
                part["part"] == 0, get_preceding_text(part["span"], F.get(parts, i - 1))
            )
            return F.concat_ws("", prefix, part["surrogate"], part["tail"])

        trailing_text = get_preceding_text(
            F.size("spans"), F.try_element_at(parts, F.lit(-1))
        )
        return F.concat_ws("", F.transform(parts, render_part), trailing_text)

    text = let(
        F.zip_with(gaps, "spans", lambda gap, span: F.concat(gap, span)), assemble_text
    )
    replacements = F.transform(
        F.filter(parts, lambda part: part["kind"].isNotNull()),
        lambda part: part.dropFields("span", "part", "tail"),
    )
    row = F.col("row").withField("text", text)
    return candidates_df.select(row.alias("row"), replacements.alias("replacements"))
