"""Licence recognition by sentence matching (German, Manabe and Inoue, 2010). Built-in functions only.

A text becomes a sequence of identifiers of known sentences, and ordered rules rewrite runs of that
sequence into licence names. It all happens within the row, so the scan has no shuffle.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillstar.llm.expressions import let
from tillstar.llm.frames import text_or_empty, with_struct_fields
from tillstar.llm.license_rules import (
    CATEGORIES,
    CUE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# A line break alone ends no sentence, because notices are wrapped. Neither does the stop in "v. 2.0".
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n\r?\n"
_UNKNOWN = "unknown"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] | None = None,
) -> DataFrame:
    """Find the licences that each text states, anywhere in it. Adds:

    - ``sentence_ids``: the identifiers of its licence sentences, in order. A sentence that grants a
      licence but matches no pattern is ``unknown``.
    - ``licenses``: the distinct licences whose rules match, in the order of the text.
    - ``license_category``: the most restrictive category among them. Without any it is ``unknown`` if
      there are licence sentences, and otherwise ``none``, as for a null or empty text.

    ``cues`` are parts of words, one of which is in every possible match; they save looking up the other
    sentences. The built-in ``sentences`` bring theirs. With any other table, or with empty ``cues``, every
    sentence is looked up unless the caller gives some. Each row is judged by its own text alone. For the
    other odd rows see :mod:`tillstar.llm`.
    """
    if cues is None:
        cues = CUE_KEYWORDS if sentences == SENTENCE_PATTERNS else ()

    def has_cue(text: Column) -> Column:
        return (
            reduce(operator.or_, (text.contains(cue) for cue in cues))
            if cues
            else lit(True)
        )

    def identifiers(text: Column) -> Column:
        candidates = transform(
            F.filter(split(text, _SENTENCE_END), has_cue), normalised_sentence
        )
        found = flatten(
            transform(
                candidates, lambda sentence: _match_sentence_ids(sentence, sentences)
            )
        )
        return when(has_cue(text), found).otherwise(array())

    def verdict(ids: Column) -> Column:
        return let(
            _apply_rules(ids, rules),
            lambda licenses: struct(
                ids.alias("sentence_ids"),
                licenses.alias("licenses"),
                _resolve_category(ids, licenses, rules).alias("license_category"),
            ),
        )

    return with_struct_fields(
        docs, let(let(lower(text_or_empty()), identifiers), verdict)
    )


def normalised_sentence(lower_case: Column) -> Column:
    """Words and numbers with one space between, without comment marks, and with "license" spelt one way."""
    words = trim(regexp_replace(lower_case, r"[^\p{L}\p{N}]+", " "))
    return replace(words, lit("licence"), lit("license"))


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """The identifiers of one normalised sentence. One that offers two licences has both."""
    matches = (
        when(sentence.rlike(rf"\b(?:{pattern})\b"), name)
        for name, pattern in sentences.items()
    )
    grants = sentence.rlike(r"\blicensed under\b")
    return let(
        array_compact(array(*matches)),
        lambda known: when((size(known) == 0) & grants, array(lit(_UNKNOWN))).otherwise(
            known
        ),
    )


def _apply_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Write the identifiers as ``<a><b>``, replace each rule's run by ``[licence]``, and list those."""
    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    for rule in rules:
        steps = (step.partition("?") for step in rule.sentences.split())
        pattern = "".join(
            f"(?:<{re.escape(name)}>){optional}" for name, optional, _ in steps
        )
        sequence = regexp_replace(sequence, pattern, f"[{rule.license}]")
    licenses = array_distinct(regexp_extract_all(sequence, lit(r"\[([^\]]+)\]")))
    return when(size(ids) > 0, licenses).otherwise(array())


def _resolve_category(
    ids: Column, licenses: Column, rules: Sequence[LicenseRule]
) -> Column:
    category = when(size(ids) == 0, "none")
    for name in reversed(CATEGORIES):
        if members := [rule.license for rule in rules if rule.category == name]:
            category = category.when(arrays_overlap(licenses, lit(members)), name)
    return category.otherwise(_UNKNOWN)
