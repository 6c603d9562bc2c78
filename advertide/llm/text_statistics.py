"""Document-level text statistics for quality filtering in any space-delimited language."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from advertide.llm.frames import let

# Count repeated words per fixed-size segment; otherwise long prose would look repetitive.
_WORDS_PER_SEGMENT = 32


def compute_text_statistics(text: Column) -> Column:
    """Return statistics as a struct of doubles. Null text is treated as empty and gives zeros."""
    text = F.coalesce(text, F.lit(""))
    parts = F.struct(
        F.length(text).alias("characters"),
        F.array_remove(F.split(text, r"\s"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        # Most text is lowercase letters and spaces, so strip those before counting other classes.
        F.regexp_replace(text, r"[a-z \p{Ll}\p{Lo}\p{M}\s]+", "").alias("marks"),
    )
    return let(
        parts, lambda text_parts: let(_compute_counts(text_parts), _compute_ratios)
    )


def _compute_counts(parts: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(parts.marks, f"[^{char_class}]+", ""))

    def add_distinct_count(acc: Column, start: Column) -> Column:
        return acc + F.size(
            F.array_distinct(F.slice(parts.words, start, _WORDS_PER_SEGMENT))
        )

    segment_starts = F.sequence(
        F.lit(1), F.size(parts.words) + 1, F.lit(_WORDS_PER_SEGMENT)
    )
    return _to_double_struct(
        characters=parts.characters,
        words=F.size(parts.words),
        distinct_words=F.aggregate(segment_starts, F.lit(0), add_distinct_count),
        lines=F.size(parts.lines),
        distinct_lines=F.size(F.array_distinct(parts.lines)),
        marks=F.length(parts.marks),
        capitals=count_chars(r"\p{Lu}"),
        digits=count_chars("0-9"),
        stops=count_chars(".?"),
        commas=count_chars(",;:"),
        exclamations=count_chars("!"),
    )


def _compute_ratios(n: Column) -> Column:
    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    n_symbols = n.marks - n.capitals - n.digits - n.stops - n.commas - n.exclamations
    return _to_double_struct(
        words=n.words,
        characters_per_word=safe_divide(n.characters, n.words),
        words_per_line=safe_divide(n.words, n.lines),
        repeated_word_share=safe_divide(n.words - n.distinct_words, n.words),
        repeated_line_share=safe_divide(n.lines - n.distinct_lines, n.lines),
        capital_share=safe_divide(n.capitals, n.characters),
        digit_share=safe_divide(n.digits, n.characters),
        symbol_share=safe_divide(n_symbols, n.characters),
        symbols_per_word=safe_divide(n_symbols, n.words),
        stops_per_word=safe_divide(n.stops, n.words),
        commas_per_word=safe_divide(n.commas, n.words),
        exclamations_per_word=safe_divide(n.exclamations, n.words),
    )


def _to_double_struct(**fields: Column) -> Column:
    return F.struct(
        *(value.cast("double").alias(name) for name, value in fields.items())
    )
