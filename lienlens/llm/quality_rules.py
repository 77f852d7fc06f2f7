"""Line-first cleaning: judge every line, drop the lines that fail, then reject gutted documents.

Everything runs as built-in column functions on the arrays of one document, so no text is shuffled
and no line leaves its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.llm.tables import read

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_KEPT_PERCENT = 60

SYMBOLS = "#*$%&|<>"
_WORD_BREAK = r"[\\x20\\x09-\\x0D]+"

# Phrases of page furniture; a short line that holds one is not part of the text.
BOILERPLATE = ["all rights reserved", "cookie", "privacy policy", "terms of use", "terms of service", "sign in",
               "log in", "subscribe", "newsletter", "enable javascript", "click here", "read more", "share this"]

# A line x fails if any of these holds. x.l: its text, x.w: its words.
LINE_RULES = {
    # Punctuation: symbols or separators in place of prose, or everything in capitals or shouted.
    "symbols": f"10 * (length(x.l) - length(translate(x.l, '{SYMBOLS}', ''))) > length(x.l)",
    "shouting": "size(x.w) >= 3 AND 2 * length(regexp_replace(x.l, '[^A-Z]', '')) > length(x.l)",
    "exclamation": "size(x.w) >= 3 AND 2 * (length(x.l) - length(replace(x.l, '!', ''))) > size(x.w)",
    # Navigation: menus and tables of separated words, or the same words again and again.
    "separators": "4 * (length(x.l) - length(replace(x.l, '|', ''))) > size(x.w)",
    "repetition": "size(x.w) >= 8 AND 10 * size(array_distinct(x.w)) < 3 * size(x.w)",
    # Boilerplate: a short line with a phrase of page furniture.
    "boilerplate": f"size(x.w) <= 15 AND lower(x.l) RLIKE '{'|'.join(BOILERPLATE)}'",
}


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its word statistics and whether it is kept."""
    return clean_lines(read(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_kept_words")


def clean_lines(documents: DataFrame) -> DataFrame:
    """doc_id, clean_text, counts and verdict of every row of documents (doc_id, text).

    A line is dropped if it fails one of LINE_RULES or repeats an earlier line. `kept` is false for a
    document with fewer than 50 words, with more than half of its words in repeated three-word
    sequences, or with fewer than 60 % of its words in the lines that stay. Null and empty texts have
    no words and are not kept. Repeated rows are judged one by one.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", text.alias("text"), F.expr(
        f"filter(split(coalesce(text, ''), '{_WORD_BREAK}'), x -> x <> '')").alias("words"), F.expr(
        f"filter(transform(split(coalesce(text, ''), '\\n'), l -> named_struct('l', l, 'w', "
        f"filter(split(l, '{_WORD_BREAK}'), x -> x <> ''))), x -> size(x.w) > 0)").alias("lines"))
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.expr("size(lines) - size(array_distinct(lines.l))").cast("long").alias("n_dup_lines"),
        _sequences().alias("sequences"), _good_lines().alias("good"))
    repeated = counted.withColumn("n_repeat_words", _words_in_repeats())
    n_kept = F.expr("aggregate(good, 0L, (n, x) -> n + size(x.w))")
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    return repeated.select(
        "doc_id", F.array_join("good.l", "\n").alias("clean_text"), "n_words", "word_chars", "n_symbols",
        "n_dup_lines", "n_repeat_words", n_kept.alias("n_kept_words"), failed.alias("base_failed"),
        (~failed & (100 * n_kept >= LEAST_KEPT_PERCENT * F.col("n_words"))).alias("kept"))


def _sequences():
    """Hash and place of every three-word sequence, equal ones side by side."""
    return F.expr("""sort_array(transform(
        if(size(words) < 3, cast(array() as array<int>), sequence(0, size(words) - 3)),
        i -> named_struct('h', xxhash64(words[i], words[i + 1], words[i + 2]), 'i', i)))""")


def _words_in_repeats():
    """Words covered by sequences that occur twice or more."""
    return F.expr("""aggregate(
        sort_array(transform(filter(sequences, (x, k) ->
            coalesce(x.h = get(sequences, k - 1).h, false) OR coalesce(x.h = get(sequences, k + 1).h, false)), x -> x.i)),
        named_struct('n', 0L, 'end', 0),
        (s, i) -> named_struct('n', s.n + i + 3 - greatest(i, s.end), 'end', i + 3), s -> s.n)""")


def _good_lines():
    """First occurrences of the lines that pass every rule."""
    fails = " OR ".join(f"({rule})" for rule in LINE_RULES.values())
    return F.expr(f"array_distinct(filter(lines, x -> NOT ({fails})))")
