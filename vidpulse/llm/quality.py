"""Quality rules for documents: in-text repetition, then lines that a host
repeats over many documents.

Everything is a column expression over one document's text, apart from one
count of lines over the corpus. Its result is a short list of lines per host,
so documents are never shuffled with their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.tables import landed, let, lookup_side, row_columns, split_words, whole_row

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"


def repeated_window_words(words: Column, width: int = 5) -> Column:
    """How many words lie in windows of ``width`` words that occur at least
    twice in the array. Windows are compared by their 64-bit hash."""
    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(places, i + 1) - p, F.lit(width))))
        return F.aggregate(gaps, F.lit(0), lambda a, g: a + g)

    def repeats(order: Column) -> Column:
        twin = lambda e, i: F.coalesce((F.get(order, i - 1)["h"] == e["h"]) | (F.get(order, i + 1)["h"] == e["h"]),
                                       F.get(order, i - 1)["h"] == e["h"], F.get(order, i + 1)["h"] == e["h"], F.lit(False))
        places = F.filter(F.transform(order, lambda e, i: F.when(twin(e, i), e["i"])), lambda p: p.isNotNull())
        return let(F.sort_array(places), covered)

    def count(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(order, repeats))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - width),
                          lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))
    return F.when(F.size(words) < width, 0).otherwise(let(windows, count))


def text_measures(text: Column) -> Column:
    """A struct of counts over one whole text (null: no words): ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier one) and ``n_repeat_words`` (in repeated 5-word windows).
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(split_words(text, SPACE), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        repeated_window_words(words).cast("long").alias("n_repeat_words")))


def plain_lines(text: Column) -> Column:
    """The document's lines in lower case, with each run of digits as one 0
    and each run of blanks as one space. Blank lines are left out."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[0-9]+", "0")
    plain = F.regexp_replace(plain, r"[\x20\x09\x0B-\x0D]+", " ")
    return F.array_remove(F.array_remove(F.split(plain, " ?\n ?"), ""), " ")


def frequent_lines(docs: DataFrame, host_col: str, text_col: str, min_documents: int, share: float) -> DataFrame:
    """Per host, the lines in more than ``max(min_documents, share * its
    documents)`` of its distinct documents: ``(_host, _frequent)`` with an
    array of ``(line, owner)``.

    Copies of one text are one document, and the text with the smallest hash
    owns the line. At most (mean lines per document / share) lines of a host
    can pass, whatever its size. Lines are counted per text first, so a line
    in a third of all documents is combined before the second shuffle.
    """
    text = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    marker = F.lit(None).cast("long")  # one null line per document counts the host's documents
    lines = F.concat(F.array_distinct(F.transform(plain_lines(F.col(text_col)), lambda x: F.xxhash64(x))), F.array(marker))
    seen = docs.select(F.coalesce(host_col, F.lit("")).alias("_host"), text.alias("owner"), F.explode(lines).alias("line"))
    counted = (seen.groupBy("_host", "line", "owner").agg(F.lit(1).alias("_one"))
               .groupBy("_host", "line").agg(F.count("*").alias("n"), F.min("owner").alias("owner"))
               .filter((F.col("n") > min_documents) | F.col("line").isNull()))
    counted = landed(counted, "line-counts")
    hosts = counted.filter("line IS NULL").select("_host", F.greatest(F.lit(min_documents), F.col("n") * share).alias("most"))
    return (counted.filter("line IS NOT NULL").join(hosts, "_host").filter("n > most")
            .groupBy("_host").agg(F.collect_list(F.struct("line", "owner")).alias("_frequent")))


def _judged(docs: DataFrame, host_col: str = "source", text_col: str = "text", min_words: int = 10,
            max_repeat: int = 20, min_documents: int = 10, share: float = 0.05, min_left: float = 0.2) -> DataFrame:
    """``(row, _quality)`` of every document; see :func:`judge_documents`."""
    frequent = lookup_side(landed(frequent_lines(docs, host_col, text_col, min_documents, share), "frequent-lines"))
    joined = docs.select(whole_row(docs), F.col(text_col).alias("_text"), F.coalesce(F.col(host_col), F.lit("")).alias("_host"))
    joined = joined.join(frequent, "_host", "left")
    text = F.xxhash64(F.coalesce("_text", F.lit("")))
    others = let(text, lambda own: F.transform(F.filter("_frequent", lambda f: f["owner"] != own), lambda f: f["line"]))
    removed = let(others, lambda gone: F.aggregate(
        F.filter(plain_lines(F.col("_text")), lambda x: F.array_contains(gone, F.xxhash64(x))),
        F.lit(0), lambda a, x: a + F.size(split_words(x, " "))))
    removed = F.when(F.col("_frequent").isNull(), 0).otherwise(removed)

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat * m["n_words"])
        return let(m["n_words"] - removed, lambda left: F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            left.alias("words_left"), failed.alias("base_failed"),
            (~failed & (left >= min_words) & (left >= min_left * m["n_words"])).alias("kept")))

    return joined.select("row", let(text_measures(F.col("_text")), verdict).alias("_quality"))


def judge_documents(docs: DataFrame, **rules) -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``_quality``: the text
    measures, ``words_left`` after the host's frequent lines are removed,
    ``base_failed`` and ``kept``.

    A document fails at once with fewer than ``min_words`` words or more than
    ``max_repeat`` percent of its words in repeated windows. It is depleted,
    and not kept, when removing frequent lines leaves fewer than ``min_words``
    words or less than ``min_left`` of them. A document that owns a line keeps
    it, so one version of a text copied all over a host stays whole. Null
    texts have no words and fail; a null host is a host of its own; repeated
    rows get equal verdicts; an empty table gives no rows.
    """
    return _judged(docs, **rules).select(*row_columns(docs, "_quality"), "_quality")


def keep_good_documents(docs: DataFrame, **rules) -> DataFrame:
    """The documents that pass :func:`judge_documents`, columns unchanged."""
    return _judged(docs, **rules).filter("_quality.kept").select(*row_columns(docs))
