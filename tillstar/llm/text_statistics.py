"""Per-document text statistics used by the quality rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
)

from tillstar.llm.expressions import WORD_PATTERN, let, split_lines, extract_words
from tillstar.llm.frames import text_or_empty, with_struct_fields

_SYMBOL = r"[#*$%&|<>]"
_NGRAM_SIZE = 3


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts, all 0 for null or blank text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: words and the code points they contain.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by any occurrence of a word trigram that appears at least twice.
    """
    text = text_or_empty()
    nonblank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": let(
                sort_array(_word_ngrams(words)), _count_words_in_repeated_ngrams
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return with_struct_fields(docs, let(extract_words(text), compute_counts))


def _word_ngrams(words: Column) -> Column:
    def build_ngram(_: Column, start: Column) -> Column:
        text = concat_ws(
            " ", *(get(words, start + offset) for offset in range(_NGRAM_SIZE))
        )
        return struct(text.alias("text"), start.alias("start"))

    return transform(
        F.slice(words, 1, greatest(size(words) - _NGRAM_SIZE + 1, lit(0))), build_ngram
    )


def _count_words_in_repeated_ngrams(ordered: Column) -> Column:
    def is_repeated(ngram: Column, index: Column) -> Column:
        return (ngram["text"] == get(ordered, index - 1)["text"]) | (
            ngram["text"] == get(ordered, index + 1)["text"]
        )

    starts = F.filter(ordered, is_repeated)["start"]
    positions = transform(
        starts, lambda start: array(*(start + offset for offset in range(_NGRAM_SIZE)))
    )
    return size(array_distinct(flatten(positions)))
