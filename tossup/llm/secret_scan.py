"""Finding credentials in texts, in built-in functions only.

Broad patterns find every candidate: keys in a provider's format, values assigned to a sensitive
name, passwords in URLs and long tokens. Most of those are hashes, identifiers or placeholders, so a
random forest, fitted to findings that someone has labelled, tells which are real. It sees a
candidate's length, its transitions between kinds of characters, how much of it dictionary words
cover, the path of its document and the words beside it. Scanning needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.llm import credentials
from tossup.llm.examples import bottom_k_sample
from tossup.llm.expressions import (
    count_matched_chars,
    count_matches,
    case_when,
    let,
    extract_matches,
    text_or_empty,
    row_struct,
)
from tossup.llm.forest import Forest, fit_forest
from tossup.sources.scratch import materialize_with

CONTEXT_CHARS = 40

# Words that identifiers and placeholders are made of, and generated secrets are not.
DICTIONARY = """
    access account add admin api app auth base bucket build cache change class client cloud code
    config connect content create data database default demo dev dummy enter env environ error event
    example factory fake file foo from get handler here host http index input insert internal item
    key list load local login manager model name new none null object pass password path placeholder
    private prod project public read redacted replace request response sample secret server service
    session set settings string table temp test the this todo token type update user value version
    xxx your
""".split()
# Words that stand beside real credentials, and words that stand beside their look-alikes.
SECRET_KEYWORDS = (
    "access api auth bearer credential key login pass private pwd secret token".split()
)
BENIGN_KEYWORDS = """
    checksum commit digest dummy etag example fake hash integrity md5 placeholder revision sample
    sha trace uuid version
""".split()
# Parts of paths where credentials are kept, and of paths where they are only shown.
SECRET_PATH_KEYWORDS = "conf credential deploy env prod secret settings".split()
BENIGN_PATH_KEYWORDS = "doc example fixture lock mock readme sample test vendor".split()

# Each rule is what leads up to a value, and the value. Where two match, the earlier one counts.
_RULES = {
    "private_key": (credentials.PRIVATE_KEY_PREFIX, credentials.PRIVATE_KEY),
    "provider_key": ("", credentials.PROVIDER_KEY),
    "url_password": (credentials.URL_PASSWORD_PREFIX, credentials.URL_PASSWORD),
    "assignment": (
        rf"(?=[A-Za-z0-9]{{1,64}}+{credentials.ASSIGNMENT_OPERATOR})"
        rf"[A-Za-z0-9]*(?i:{credentials.SENSITIVE_NAME_PATTERN}){credentials.ASSIGNMENT_OPERATOR}[\"']?",
        credentials.ASSIGNED_VALUE,
    ),
    "long_token": ("", r"(?=[A-Za-z+/_-]{0,64}+\d)[\w+/-]{20,}={0,2}"),
}
_CANDIDATE = (
    "(?<![A-Za-z0-9])(?:" + "|".join(f"{a}(?:{b})" for a, b in _RULES.values()) + ")"
)


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate in rows of ``doc_id``, ``path`` and ``text``; nothing else is read.

    The columns are ``doc_id``, ``path``, ``rule``, ``start`` (code points before it), ``value``,
    and the text just ``before`` and ``after`` it, up to the neighboring candidates. Texts are
    searched whole, and null or empty ones give no row. Repeated rows give their candidates twice,
    a null id or path stays null, and an empty table gives no rows.
    """
    text, found = text_or_empty(), F.col("found")
    cut = F.struct(F.col("matches"), F.split(text, _CANDIDATE, -1).alias("gaps"))

    def placed(cut: Column) -> Column:
        spans = F.zip_with(
            cut["gaps"], cut["matches"], lambda a, b: F.length(a) + F.length(b)
        )

        def described(ends: Column) -> Column:
            return F.transform(
                cut["matches"],
                lambda match, i: F.struct(
                    match.alias("found"),
                    ends[i].alias("end"),
                    F.right(cut["gaps"][i], F.lit(CONTEXT_CHARS)).alias("gap"),
                    F.left(cut["gaps"][i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
                ),
            )

        return let(_prefix_sums(spans), described)

    followed = F.concat(found, "after")
    rule = case_when(
        (followed.rlike(f"^{a}(?:{b})"), name) for name, (a, b) in _RULES.items()
    )
    lead = case_when(
        (F.col("rule") == name, F.regexp_extract(found, f"^{a}", 0))
        for name, (a, _) in _RULES.items()
    )
    # As a generator, the search runs once, and texts without a candidate go no further.
    nonempty = F.explode(
        F.filter(
            F.array(extract_matches(text, _CANDIDATE)), lambda some: F.size(some) > 0
        )
    )
    return (
        docs.select("doc_id", "path", "text", nonempty.alias("matches"))
        .select("doc_id", "path", F.inline_outer(let(cut, placed)))
        .withColumn("rule", rule)
        .withColumn("lead", lead)
        .select(
            "doc_id",
            "path",
            "rule",
            (F.col("end") - F.length(found) + F.length("lead"))
            .cast("long")
            .alias("start"),
            F.substr(found, F.length("lead") + 1).alias("value"),
            F.right(F.concat("gap", "lead"), F.lit(CONTEXT_CHARS)).alias("before"),
            "after",
        )
    )


def fit_secret_filter(
    findings: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 24,
    depth: int = 8,
    seed: int = 0,
) -> Forest:
    """Fit the forest to rows like those of `find_candidates`, whose ``label`` is 1 if it is real.

    Fitting uses a random sample of at most ``max_examples`` distinct labelled findings. If they all
    have the same label, so will every candidate; without any, every candidate counts as real.
    """
    draw = F.xxhash64(F.lit(seed), "path", "value", "before", "after", "label").alias(
        "draw"
    )
    labelled = findings.filter(F.col("label").isNotNull())
    distinct = labelled.select(
        draw, "path", "rule", "value", "before", "after", "label"
    ).distinct()
    drawn = bottom_k_sample(distinct, max_examples)
    features = _feature_columns()
    sample, seen = materialize_with(
        drawn.withColumns(features).select(*features, "label"),
        F.avg("label").alias("share"),
    )
    if seen["share"] in (None, 0, 1):
        return Forest(["0D" if seen["share"] == 0 else "1D"])
    return fit_forest(sample, list(features), n_trees, depth, seed)


def classify_candidates(
    candidates: DataFrame, forest: Forest, threshold: float = 0.5
) -> DataFrame:
    """The rows of `find_candidates` with the forest's ``score`` and the verdict ``is_secret``.

    Further columns pass through unchanged, but for those of these two names, which are replaced. A
    null counts as empty text, repeated rows stay repeated, and an empty table gives no rows.
    """
    given = candidates.drop("score", "is_secret")
    features = [feature.alias(name) for name, feature in _feature_columns().items()]
    scored = given.select(row_struct(given), *features).withColumn(
        "score", forest.probability()
    )
    return scored.select(
        "row.*", "score", (F.col("score") >= threshold).alias("is_secret")
    )


def _feature_columns() -> dict[str, Column]:
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))
    longest_first = sorted(DICTIONARY, key=len, reverse=True)

    def count_words(text: Column, words: list[str]) -> Column:
        return count_matches(F.lower(text), "|".join(words))

    features = {
        "value_length": length,
        "transitions": count_matches(value, r"[a-z]+|[A-Z]+|\d+|[^a-zA-Z\d]+") / length,
        "repeats": count_matches(value, r"(.)(?=\1)") / length,
        "digits": count_matched_chars(value, r"\d") / length,
        "capitals": count_matched_chars(value, "[A-Z]") / length,
        "separators": count_matched_chars(value, r"[-_./]") / length,
        "brackets": count_matched_chars(value, r"[<>{}()\[\]]"),
        "dictionary_coverage": count_matched_chars(
            F.lower(value), "|".join(longest_first)
        )
        / length,
        "alarming_path": count_words(path, SECRET_PATH_KEYWORDS),
        "calming_path": count_words(path, BENIGN_PATH_KEYWORDS),
        "alarming_before": count_words(before, SECRET_KEYWORDS),
        "calming_before": count_words(
            before, [rf"(?<![a-z]){word}" for word in BENIGN_KEYWORDS]
        ),
        "calming_after": count_words(
            after, [rf"(?<![a-z]){word}" for word in BENIGN_KEYWORDS]
        ),
        "rule_number": F.coalesce(
            F.array_position(F.lit(list(_RULES)), F.col("rule")), F.lit(0)
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _prefix_sums(values: Column) -> Column:
    """An array's prefix sums, in log n passes that each add the sums from twice as far back."""

    def add_earlier(totals: Column, step: Column) -> Column:
        back = F.pow(2, step).cast("int")
        return F.transform(
            totals, lambda t, i: t + F.coalesce(F.get(totals, i - back), F.lit(0))
        )

    steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(values))))
    return F.aggregate(steps, values, add_earlier)
