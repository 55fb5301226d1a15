"""Recognising licences by their sentences (German, Manabe and Inoue, 2010), in SQL functions only.

A text is split into sentences, each normalised sentence is mapped to the identifiers of the known
licence sentences in it, and ordered rules are matched against the sequence of identifiers. All of
this happens within the row, so the scan needs no shuffle.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    array_union,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from rinkcast.llm.frames import let, text_or_empty
from rinkcast.llm.license_rules import LICENSE_KEYWORDS, RULES, SENTENCE_PATTERNS, Rule

# A legal sentence that isn't known. It breaks a rule's sequence, as an added clause should.
UNKNOWN = "unknown"

# Sentences without a cue that stand between legal ones. They break a sequence too, unless they
# have no two words, like the numbers of a list.
OTHER = "other"
_TWO_WORDS = r"\p{L}{2}\P{L}+\p{L}"

# A stop that ends no abbreviation, or an empty line. Single line breaks only wrap a sentence.
_SENTENCE_END = r"[.!?](?=\s)(?<!\b(?:v|ver|inc|ltd|co|corp)\.)|\n[ \t\r#*/;%-]*+\n"

# Signs that mean something become words, and all others spaces. A label's value ends with its line.
NORMALIZATION_RULES = (
    (r"(?<=\d)\+", " or later "),
    (r"\n(?<=license:[^\n]{2,60}\n)", " and "),
    (r"license:", " licensed under "),
    (r"[^\p{L}\p{N}]+", " "),
)


def _contains_keyword(text: Column, cues: Sequence[str]) -> Column:
    return reduce(operator.or_, (text.contains(word) for word in cues))


def _normalize_sentence(sentence: Column) -> Column:
    padded = concat(lit(" "), sentence, lit(" "))
    spelled = replace(padded, lit("licenc"), lit("licens"))
    for signs, words in NORMALIZATION_RULES:
        spelled = regexp_replace(spelled, signs, words)
    return spelled


def _match_sentence_patterns(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """The known wordings in their order in the sentence; unpunctuated lines may hold several."""
    found = [
        struct(
            regexp_instr(sentence, lit(f" (?:{pattern}) ")).alias("at"),
            lit(name).alias("id"),
        )
        for name, pattern in sentences.items()
    ]
    known = array_sort(F.filter(array(*found), lambda match: match["at"] > 0))["id"]
    return let(
        known, lambda ids: when(size(ids) > 0, ids).otherwise(array(lit(UNKNOWN)))
    )


def sentence_identifiers(
    text: Column,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> Column:
    """The identifiers of a text's legal sentences in order, with ``OTHER`` for text between."""
    key_words = [max(cue.split(" "), key=len) for cue in cues]

    def of_sentence(raw: Column) -> Column:
        other = when(raw.rlike(_TWO_WORDS), array(lit(OTHER))).otherwise(array())

        def if_legal(words: Column) -> Column:
            return when(
                _contains_keyword(words, cues),
                _match_sentence_patterns(words, sentences),
            )

        return coalesce(
            when(
                _contains_keyword(raw, key_words),
                let(_normalize_sentence(raw), if_legal),
            ),
            other,
        )

    def identify(lowered: Column) -> Column:
        found = flatten(transform(split(lowered, _SENTENCE_END), of_sentence))
        listed = regexp_replace(array_join(found, " "), f"(?<={OTHER})(?: {OTHER})", "")
        between = regexp_replace(listed, f"^{OTHER}|{OTHER}$", "")
        names = regexp_extract_all(between, lit(r"\S+"), 0)
        return when(_contains_keyword(lowered, key_words), names).otherwise(array())

    return let(lower(text), identify)


def matched_licenses(identifiers: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The distinct licences whose rules match a sequence of identifiers, in the rules' order."""

    def marked(names: Sequence[str]) -> str:
        return "".join(f"<{name}>" for name in names)

    def state(rest: Column, found: Column) -> Column:
        return struct(rest.alias("rest"), found.alias("found"))

    def try_rule(before: Column, rule: Column) -> Column:
        rest = replace(before["rest"], rule[1], lit("|"))
        matched = state(rest, array_union(before["found"], array(rule[0])))
        return when(before["rest"].contains(rule[1]), matched).otherwise(before)

    table = array(*(lit([rule.license, marked(rule.sentences)]) for rule in rules))
    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    nothing = array().cast("array<string>")
    found = aggregate(table, state(sequence, nothing), try_rule)["found"]
    return when(size(identifiers) > 0, found).otherwise(nothing)


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """A row per input row: doc_id, license, licenses and sentence_ids.

    ``licenses`` has every licence whose rule matches anywhere in the text, however long that is,
    and ``license`` the one whose rule comes first, or null. A denied notice is no match. A null or
    empty text has no sentences. Ids are only passed through, so a repeated row is answered again.
    """
    identified = sentence_identifiers(text_or_empty(), sentences, cues).alias(
        "sentence_ids"
    )
    return (
        docs.select("doc_id", identified)
        .withColumn("licenses", matched_licenses(col("sentence_ids"), rules))
        .select(
            "doc_id", get("licenses", 0).alias("license"), "licenses", "sentence_ids"
        )
    )
