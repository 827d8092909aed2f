"""Quality rules in DataFrame functions: bad lines go first, then documents that lose too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
#: Signs that prose rarely has, counted against the words of a line.
MARKS = r"[^#*$%&|<>!?{}~^\\]+"
#: Marks that have a purpose: headings, formulas, emphasis, the end of a question or call, sums of money and shares.
PURPOSE = (r"^\s*#{1,6}\s|\$[^$\s](?:[^$]*[^$\s])?\$|\*{1,2}[^*\s][^*]*\*{1,2}|(?<=[\p{L}\p{N})])[?!](?=[\s\"'”’»)]|$)"
           r"|\$(?=\p{N})|(?<=\p{N})%")
#: A line of code or of a formula's source.
CODE = r"[{};]\s*$|^\s*[}\\]|\\[A-Za-z]+|\w\(|&&|\|\||[=!<>]=|[-=]>"
#: Phrases of page furniture; a short line with one goes.
BOILERPLATE = (r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)"
               r"|accept (all )?cookies|click here|skip to (main )?content|enable javascript)\b")


#: A short line that may be an entry of a menu: up to three words, the first with a capital, and no sentence end.
ENTRY = r"^\s*\p{Lu}[^\s.!?:;,]*(?:\s[^\s.!?:;,]+){0,2}\s*$"
#: What a line of titles doesn't have: a word without a capital, or punctuation.
#: The headline of a text mostly has a short one, such as "The", "In" or "Der", too.
NO_TITLES = r"(?:^|\s)(?:[^\s\p{Lu}|»›>·•→]|\p{Lu}\p{Ll}{0,2}(?:\s|$))|[.!?:;,]"
BETWEEN_ENTRIES = r"\s[|»›>·•→]\s.*\s[|»›>·•→]\s"
SENTENCE_END = r"[.!?…。！？][\"'”’»)]*\s*$"


def _good_line(line: Column) -> Column:
    """Whether a line passes the rules that need no other line.

    Punctuation: fewer marks than a third of the words; a line of one or two
    words may have two, but not marks alone.  Marks with a purpose don't
    count, nor does code.  Navigation: no row of four or more titles, and no
    entries between separators, unless a sentence ends there.  Boilerplate:
    no such phrase in a line of under 200 characters.
    """
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1

    def dense(part: Column) -> Column:
        marks = F.length(F.regexp_replace(part, MARKS, ""))
        return F.when(words > 2, marks * 3 > words).otherwise((marks > 2) | ((marks > 0) & ~line.rlike(r"[\p{L}\p{N}]")))

    marked = dense(line) & ~line.rlike(CODE) & dense(F.regexp_replace(line, PURPOSE, ""))
    titles = (words > 3) & ~line.rlike(NO_TITLES) & line.rlike(r"\p{Ll}")
    menu = titles | (line.rlike(BETWEEN_ENTRIES) & ~line.rlike(SENTENCE_END))
    return ~marked & ~menu & ~((F.length(line) < 200) & line.rlike(BOILERPLATE))


def _menu_lines(full: str) -> Column:
    """Numbers of the lines in runs of three or more entries, from (number, entry) of all lines with text."""
    entry = lambda i: F.coalesce(F.get(F.col(full), i)["entry"], F.lit(False))
    run = lambda x, i: x["entry"] & ((entry(i - 1) & (entry(i - 2) | entry(i + 1))) | (entry(i + 1) & entry(i + 2)))
    return F.transform(F.filter(full, run), lambda x: x["number"])


def _repeat_words(words: str, grams: str) -> Column:
    """Words covered by three-word windows that occur twice, from the sorted (hash, place) pairs of all windows."""
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    twice = F.filter(grams, lambda x, i: same(x, F.get(F.col(grams), i - 1)) | same(x, F.get(F.col(grams), i + 1)))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    step = lambda done, at: F.struct((done["n"] + at + 3 - F.greatest(done["end"], at)).alias("n"), (at + 3).alias("end"))
    return F.aggregate(F.sort_array(F.transform(twice, lambda x: x["place"])), start, step, lambda done: done["n"])


def assess(documents: DataFrame, min_words: int = 50, max_repeat: float = 0.5, max_lost: float = 0.3,
           text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, clean_text and kept.

    ``clean_text`` has the good lines only.  A document fails at once if it
    has under ``min_words`` words or over ``max_repeat`` of them lie in
    repeated three-word windows; else it is kept if cleaning takes at most
    ``max_lost`` of its characters.  A null text has no words and fails.  Rows
    are judged one by one, so repeated rows fare alike; all columns stay, and
    columns named like the new ones are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    hashes = F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))), lambda w, i:
                         F.xxhash64(w, F.get(F.col("_words"), i + 1), F.get(F.col("_words"), i + 2)))
    placed = F.transform("_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    # Most texts repeat no window, so only the others are sorted.
    grams = F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(placed)).otherwise(F.array().cast("array<struct<hash:bigint,place:int>>"))
    lines = F.filter("_lines", lambda x: F.btrim(x, F.lit(SPACES)) != "")
    found = (documents.withColumn("_words", words).withColumn("_hashes", hashes).withColumn("_grams", grams)
             .withColumn("_lines", F.split(text, "\n", -1)).withColumn("_full", lines))
    numbered = F.transform("_lines", lambda x, i: F.struct(i.alias("number"), x.rlike(ENTRY).alias("entry"), (F.btrim(x, F.lit(SPACES)) != "").alias("full")))
    found = found.withColumn("_entries", F.filter(numbered, lambda x: x["full"]))
    found = found.withColumns({
        "_repeat": _repeat_words("_words", "_grams").cast("long"),
        "_menu": _menu_lines("_entries")})
    # Most texts have no menu.
    rest = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_menu"), lambda i: F.get(F.col("_lines"), i))
    found = found.withColumn("_rest", F.when(F.size("_menu") > 0, rest).otherwise(F.col("_lines")))
    found = found.withColumn("_clean", F.array_join(F.filter("_rest", _good_line), "\n"))
    failed = (F.size("_words") < min_words) | (F.col("_repeat") > max_repeat * F.size("_words"))
    kept = ~failed & (F.length(text) - F.length("_clean") <= max_lost * F.length(text))
    measures = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long"),
        "n_repeat_words": F.col("_repeat"), "base_failed": failed, "clean_text": F.col("_clean"), "kept": kept}
    # Filters on generated columns stay above the generator, so no filter computes the measures over again.
    one = F.explode(F.array(F.struct(*(v.alias(k) for k, v in measures.items()))))
    same = [c for c in documents.columns if c not in measures]
    return found.select(*same, one.alias("_measures")).select(*same, "_measures.*")
