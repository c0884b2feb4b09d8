"""Per-document text statistics as Spark expressions, computed on whole texts without Python."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are separated by space, tab, line feed, vertical tab, form feed and carriage return only.
SEPARATOR = "[ \\x09-\\x0D]+"
WORD_CHARACTER = "[^ \\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks")


def add_counts(df: DataFrame, text_col: str, name: str = "counts") -> DataFrame:
    """Add one struct column `name` with these counts of `text_col` (a null text counts as empty).

    * n_words, word_chars: words, and the code points in them
    * n_symbols: characters out of ``#*$%&|<>``
    * n_dup_lines: lines with a word that equal an earlier line
    * n_repeat_words: words inside three-word windows that occur twice or more
    * n_upper, n_marks: upper-case letters, and ``!`` or ``?``

    Each step is a projection of its own because later ones use its array
    several times. All of them stream row by row: no shuffle, no explode.

    Windows that may be repeated are found by sorting 64-bit numbers whose high bits are the
    window's hash and whose low bits, just as many as the text's length
    needs, are its position; equal neighbours are candidates. Those few are
    then sorted by their whole hash, which decides.
    """
    mine = [f"_{name}_{x}" for x in ("text", "words", "bits", "gram", "windows", "packed", "pairs", "at", "lines")]
    text, words, bits, gram, windows, packed, pairs, at, lines = mine

    df = df.withColumn(text, F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    df = df.withColumn(words, F.array_remove(F.split(F.col(text), SEPARATOR), ""))
    df = df.withColumn(gram, F.transform(F.col(words), lambda w: F.xxhash64(w))).withColumn(
        bits, F.length(F.bin(F.size(words)))
    )
    df = df.withColumn(
        windows,
        F.expr(
            f"slice(transform(`{gram}`, (h, i) -> xxhash64(h, get(`{gram}`, i + 1), get(`{gram}`, i + 2))), "
            f"1, greatest(size(`{gram}`) - 2, 0))"
        ),
    )
    # Most texts repeat no window and skip the sort.
    df = df.withColumn(
        packed,
        F.expr(
            f"if(size(array_distinct(`{windows}`)) < size(`{windows}`), "
            f"sort_array(transform(`{windows}`, (h, i) -> shiftleft(h, `{bits}`) | i)), array())"
        ),
    )
    df = df.withColumn(
        pairs,
        F.expr(
            f"sort_array(transform(filter(`{packed}`, (x, i) -> "
            f"shiftrightunsigned(x, `{bits}`) <=> shiftrightunsigned(get(`{packed}`, i + 1), `{bits}`) or "
            f"shiftrightunsigned(x, `{bits}`) <=> shiftrightunsigned(get(`{packed}`, i - 1), `{bits}`)), "
            f"x -> struct(get(`{windows}`, int(x & (shiftleft(1L, `{bits}`) - 1))) as h, x & (shiftleft(1L, `{bits}`) - 1) as p)))"
        ),
    )
    df = df.withColumn(
        at,
        F.expr(
            f"sort_array(transform(filter(`{pairs}`, (x, i) -> x.h <=> get(`{pairs}`, i + 1).h or x.h <=> get(`{pairs}`, i - 1).h), "
            f"x -> x.p))"
        ),
    )
    # Windows that start at sorted positions p cover min(3, next p - p) new words each.
    covered = F.expr(
        f"aggregate(transform(`{at}`, (x, i) -> least(3L, coalesce(get(`{at}`, i + 1) - x, 3L))), 0L, (sum, x) -> sum + x)"
    )
    with_word = F.filter(F.split(F.col(text), "\n"), lambda line: line.rlike(WORD_CHARACTER))
    df = df.withColumn(lines, with_word)
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(F.col(words), "")).cast("long").alias("word_chars"),
        F.regexp_count(F.col(text), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.regexp_count(F.col(text), F.lit("\\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count(F.col(text), F.lit("[!?]")).cast("long").alias("n_marks"),
    )
    # A one-element explode keeps later filters from being rewritten in terms of the arrays above,
    # which would count every text again for each mention.
    return df.select("*", F.explode(F.array(counts)).alias(name)).drop(*mine)
