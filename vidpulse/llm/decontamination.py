"""Benchmark passages in training documents, found through a positional
inverted index.

Each benchmark passage is looked up by its rarest word in the corpus: only
those words' postings are kept. A posting holds the words around it, so the
other words' positions, shifted by their offsets in the passage, are
intersected on the spot and no frequent word's postings are ever stored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.tables import landed, lookup_side, row_columns, split_words, whole_row

BREAKS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
SEGMENT = 512


def plain_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return split_words(F.translate(text, ascii_uppercase, ascii_lowercase), BREAKS)


def benchmark_phrases(items: DataFrame, item_col: str, text_col: str, width: int) -> DataFrame:
    """``(item, phrase)``: each run of ``width`` words of every item; a
    shorter item is one phrase, one without words has none."""
    words = items.select(F.col(item_col).alias("item"), plain_words(F.col(text_col)).alias("w")).filter(F.size("w") > 0)
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1))), lambda i: F.slice("w", i, width))
    return words.select("item", F.explode(runs).alias("phrase")).distinct()


def rarest_terms(docs: DataFrame, phrases: DataFrame, text_col: str) -> DataFrame:
    """``(phrase, term, at)``: each phrase's rarest word in the corpus and its
    offset. Phrases with a word that no document has are left out."""
    terms = phrases.select("phrase", F.posexplode("phrase").alias("at", "term"))
    vocabulary = lookup_side(landed(terms.select("term").distinct(), "benchmark-terms"))
    counts = landed(docs.select(F.explode(plain_words(F.col(text_col))).alias("term")).join(vocabulary, "term")
                    .groupBy("term").agg(F.count("*").alias("n")), "term-counts")
    return (terms.join(counts, "term").groupBy("phrase")
            .agg(F.min(F.struct("n", "at", "term")).alias("rare"), F.count("*").alias("known"))
            .filter(F.col("known") == F.size("phrase")).select("phrase", "rare.term", "rare.at"))


def postings(docs: DataFrame, terms: DataFrame, reach: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, text_hash, term, pos, first, around)`` for every occurrence of
    the ``terms``: its word position and the words up to ``reach`` before and
    after it, starting at position ``first``.

    Texts are cut into overlapping segments first, so a row never carries a
    whole long text.
    """
    def segment(k: Column) -> Column:
        first = F.greatest(k * SEGMENT - reach, F.lit(0))
        return F.struct((k * SEGMENT).alias("own"), first.alias("first"),
                        F.slice("w", first + 1, (k + 1) * SEGMENT + reach - first).alias("words"))

    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        plain_words(F.col(text_col)).alias("w")).filter(F.size("w") > 0)
    cut = words.select("id", "text_hash", F.explode(F.transform(
        F.sequence(F.lit(0), F.floor((F.size("w") - 1) / SEGMENT).cast("int")), segment)).alias("s"))
    each = cut.select("id", "text_hash", "s", F.posexplode("s.words").alias("at", "term"))
    each = each.withColumn("pos", F.col("s.first") + F.col("at")).filter("pos >= s.own AND pos < s.own + " + str(SEGMENT))
    first = F.greatest(F.col("pos") - reach, F.lit(0))
    return each.join(terms, "term").select(
        "id", "text_hash", "term", "pos", first.alias("first"),
        F.slice("s.words", first - F.col("s.first") + 1, F.col("pos") + reach + 1 - first).alias("around"))


def find_phrases(docs: DataFrame, phrases: DataFrame, width: int = 10, slack: int = 3,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_hash, phrase, start, exact)``: each place where a phrase
    occurs. Exact matches are word for word; the others are proximity matches,
    with all the phrase's words within ``slack`` words of its place."""
    rare = landed(rarest_terms(docs, phrases.select("phrase").distinct(), text_col), "rarest-terms")
    terms = lookup_side(landed(rare.select("term").distinct(), "index-terms"))
    index = landed(postings(docs, terms, width - 1 + slack, id_col, text_col), "postings")
    met = index.join(lookup_side(rare), "term").withColumn("start", F.col("pos") - F.col("at"))
    inside = F.col("start") - F.col("first")
    low = F.greatest(inside - slack, F.lit(0))
    exact = F.when(inside < 0, False).otherwise(
        F.slice("around", F.greatest(inside, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    near = F.size(F.array_except("phrase", F.slice("around", low + 1, inside + F.size("phrase") + slack - low))) == 0
    return (met.withColumn("exact", exact).filter(F.col("exact") | near)
            .select("id", "text_hash", "phrase", "start", "exact"))


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", slack: int = 0) -> DataFrame:
    """``(id, text_hash, n_hit, items, near_items)`` for each document that
    contains a benchmark phrase word for word: how many of its words lie in
    one, and the ids of the items as sorted text.

    With ``slack``, ``near_items`` are the items that only have proximity
    matches (:func:`find_phrases`), and documents with nothing else have a row
    too, with ``n_hit`` 0; without it there are none.

    Items without words match nothing, items without id count as hits but are
    not listed, and equal rows of ``docs`` give one row. Documents without a
    match give none; a null text has no words.
    """
    phrases = landed(benchmark_phrases(items, item_col, item_text_col, width), "phrases")
    found = find_phrases(docs, phrases, width, slack, id_col, text_col)
    found = landed(found if slack else found.filter("exact"), "phrase-matches")
    spots = F.explode(F.sequence(F.col("start"), F.col("start") + F.size("phrase") - 1)).alias("pos")
    hit = found.filter("exact").select("id", "text_hash", spots).distinct().groupBy("id", "text_hash").agg(F.count("*").alias("n_hit"))
    item = F.col("item").cast("string")
    named = (found.select("id", "text_hash", "phrase", "exact").distinct().join(lookup_side(phrases), "phrase")
             .groupBy("id", "text_hash").agg(F.sort_array(F.collect_set(F.when(F.col("exact"), item))).alias("items"),
                                             F.sort_array(F.collect_set(F.when(~F.col("exact"), item))).alias("near")))
    keyed = hit.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "n_hit")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return named.join(keyed, same, "left").select(
        "id", "text_hash", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "items", F.array_except("near", "items").alias("near_items"))


def _matched(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id",
             text_col: str = "text", **columns) -> DataFrame:
    """``(row, _hits)`` of every document."""
    found = landed(contamination(docs, items, width, id_col, text_col, **columns), "contamination").select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.struct("n_hit", "items", "near_items").alias("_hits"))
    keyed = docs.select(whole_row(docs), F.col(id_col).alias("_own_id"), F.xxhash64(text_col).alias("_own_hash"))
    same = F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_hash") == F.col("_hash"))
    return keyed.join(lookup_side(found), same, "left").select("row", "_hits")


def with_contamination(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """All rows of ``docs`` with ``_hits``, the :func:`contamination` of the
    row as ``(n_hit, items, near_items)``, or null for a clean one."""
    return _matched(docs, items, **options).select(*row_columns(docs, "_hits"), "_hits")


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark phrase word for word, columns
    unchanged; proximity matches stay."""
    return _matched(docs, items, **options).filter("_hits IS NULL OR _hits.n_hit = 0").select(*row_columns(docs))
