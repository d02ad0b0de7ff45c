"""Benchmark passages in documents, found with a distributed positional inverted index.

The index holds, for every term that the benchmark uses, its postings (text, position) in
all documents, sorted by term within each segment file. A search starts from the two rarest
terms of each benchmark window: their posting lists, each shifted by the term's place in the
item, are intersected. What both lists share is compared with the text word by word. Only
DataFrame functions run, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownerlens.llm.common import ascii_lower, fingerprint, joined_by_text, stored
from ownerlens.session import read_table

WINDOW = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_SHARE = 20             # contaminated: one word in so many, or more, is in a passage


def words_of(text: Column) -> Column:
    """Words of digits, letters and characters beyond ASCII, A-Z lower-cased."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS, -1), "")


def benchmark_items(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """(item, item_id as text, words) of every benchmark row that has a word."""
    return stored(benchmark.select(F.col(item).cast("string").alias("item_id"),
                                   words_of(F.col(text)).alias("words"))
                  .where(F.size("words") > 0).distinct()
                  .select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words"), "items")


def positional_index(documents: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Postings (term, doc, pos, mark) of the items' terms in all ``documents``.

    ``term`` and ``doc`` are 64-bit hashes of the word and of the text. Every text ends in an
    end mark (the empty word) whose position is the text's length in words; ``mark`` is set
    there only, a second hash of the text.
    """
    terms = stored(items.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("term"))
                   .union(items.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("term")))
                   .distinct(), "terms")
    # The hash is made before the words are listed, once for each text.
    texts = documents.select(fingerprint(F.coalesce(text, F.lit(""))).alias("doc"), F.col(text).alias("text"))
    tokens = texts.select("doc", F.posexplode(
        F.concat(words_of(F.col("text")), F.array(F.lit("")))).alias("pos", "word"))
    end = F.when(F.col("word") == "", F.col("doc.b"))
    postings = tokens.select(F.xxhash64("word").alias("term"), F.col("doc.a").alias("doc"), "pos",
                             end.alias("mark")).join(terms, "term")
    return stored(postings.sortWithinPartitions("term"), "postings")


def _rarest_pairs(index: DataFrame, items: DataFrame) -> DataFrame:
    """(term, item, one, two, side, place): the places of the two rarest terms of every window
    of every item. ``side`` is 1 for the rarer, 2 for the other, 3 if the window is one word.
    A window with a term that no document has can't occur and is left out."""
    found = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    places = items.select("item", F.posexplode("words").alias("place", "word")).withColumn(
        "term", F.xxhash64("word")).join(found, "term", "left")
    by_item = places.groupBy("item").agg(F.sort_array(F.collect_list(
        F.struct("place", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("terms"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - WINDOW + 1, F.lit(1)))
    window = F.sort_array(F.transform(F.slice("terms", F.col("start"), WINDOW),
                                      lambda t: F.struct(t["n"], t["place"], t["term"])))
    pairs = (by_item.select("item", "terms", F.explode(starts).alias("start"))
             .select("item", window.alias("w"))
             .select("item", F.get("w", F.lit(0)).alias("one"),
                     F.coalesce(F.get("w", F.lit(1)), F.get("w", F.lit(0))).alias("two"))
             .where("one.n > 0").distinct())
    sides = F.when(F.col("one.place") == F.col("two.place"),
                   F.array(F.struct(F.col("one").alias("at"), F.lit(3).alias("side")))).otherwise(
        F.array(F.struct(F.col("one").alias("at"), F.lit(1).alias("side")),
                F.struct(F.col("two").alias("at"), F.lit(2).alias("side"))))
    return stored(pairs.select("item", F.col("one.place").alias("one"), F.col("two.place").alias("two"),
                               F.explode(sides).alias("s"))
                  .select(F.col("s.at.term").alias("term"), "item", "one", "two", "s.side",
                          F.col("s.at.place").alias("place")), "probes")


def candidates(index: DataFrame, items: DataFrame, slop: int = 0) -> DataFrame:
    """(doc, item, shift): where the two rarest terms of a window stand as in the item, moved
    by ``shift``. With ``slop`` their distance may differ from the item's by up to so many
    words, and ``shift`` is one of the two."""
    shift = F.col("pos") - F.col("place")
    hits = index.join(_rarest_pairs(index, items), "term").select(
        "doc", "item", "one", "two", "side", shift.alias("shift"))
    # Cells of slop + 1 words: the second term also enters the cells within its reach.
    cell = lambda c: F.floor(c / (slop + 1))
    if slop:
        reach = F.when(F.col("side") == 2, F.sequence(cell(F.col("shift") - slop), cell(F.col("shift") + slop)))
        hits = hits.withColumn("cell", F.explode(F.coalesce(reach, F.array(cell(F.col("shift"))))))
    else:
        hits = hits.withColumn("cell", F.col("shift"))
    return (hits.groupBy("doc", "item", "one", "two", "cell")
            .agg(F.bit_or("side").alias("sides"), F.min("shift").alias("shift"))
            .where("sides = 3").select("doc", "item", "shift").distinct())


def proximity_matches(documents: DataFrame, benchmark: DataFrame, slop: int = 3,
                      text: str = "text") -> DataFrame:
    """(doc, item_id, near): where the rarest terms of a benchmark window stand close together
    in a text, though the phrase between them may be changed; ``near`` is the word position
    that the item's start would have. ``doc`` is ``xxhash64`` of the text."""
    items = benchmark_items(benchmark)
    return (candidates(positional_index(documents, items, text), items, slop)
            .join(items.select("item", "item_id"), "item")
            .select("doc", "item_id", F.col("shift").alias("near")))


def phrase_matches(documents: DataFrame, index: DataFrame, items: DataFrame,
                   text: str = "text") -> DataFrame:
    """(doc, item_id, places): exact matches of whole windows, with the positions of the words
    they cover. ``doc`` is the text's fingerprint."""
    # A text's words go beside each item once, however many places there are to compare.
    found = (candidates(index, items).groupBy("doc", "item").agg(F.collect_list("shift").alias("shifts"))
             .groupBy(F.col("doc").alias("a")).agg(F.collect_list(F.struct("item", "shifts")).alias("found")))
    full = F.coalesce(text, F.lit(""))
    rows = (documents.select(F.col(text).alias("text"), fingerprint(full).alias("doc"))
            .withColumn("a", F.col("doc.a")).join(found, "a")
            .select("doc", words_of(F.col("text")).alias("have"), F.explode("found").alias("f"))
            .select("doc", "have", "f.item", "f.shifts").join(items, "item"))
    size = F.least(F.size("words"), F.lit(WINDOW))
    windows = F.sequence(F.lit(0), F.size("words") - size)

    def covered(shift: Column) -> Column:
        fits = F.filter(windows, lambda w: F.when(
            shift + w >= 0, F.slice("have", shift + w + 1, size) == F.slice("words", w + 1, size)))
        return F.flatten(F.transform(fits, lambda w: F.sequence(shift + w, shift + w + size - 1)))

    places = F.array_distinct(F.flatten(F.transform("shifts", covered)))
    return rows.select("doc", "item_id", places.alias("places")).where(F.size("places") > 0)


def contaminated_texts(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """(doc, n_words, n_hit, items) for every distinct text: words inside a benchmark passage
    and the sorted ids, as text, of the items they come from (null ids are left out)."""
    items = benchmark_items(benchmark)
    index = positional_index(documents, items, text)
    lengths = (index.where(F.col("mark").isNotNull()).select(
        F.struct(F.col("doc").alias("a"), F.col("mark").alias("b")).alias("doc"),
        F.col("pos").cast("long").alias("n_words")).distinct())
    matches = phrase_matches(documents, index, items, text)
    hits = (matches.select("doc", "item_id", F.explode("places").alias("place"))
            .groupBy("doc", "place").agg(F.collect_set("item_id").alias("items"))
            .groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit"),
                                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return lengths.join(hits, "doc", "left").select(
        "doc", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` plus ``n_words``, ``n_hit``, ``items`` and ``contaminated``: whether one
    word in ``MIN_SHARE`` or more is part of a benchmark passage.

    A passage is ``WINDOW`` consecutive words of an item, or all words of a shorter one. Null
    and empty texts have no words and are clean, and so is everything if the benchmark is
    empty. Input columns of the four names are replaced.
    """
    dirty = (F.col("n_hit") > 0) & (MIN_SHARE * F.col("n_hit") >= F.col("n_words"))
    found = contaminated_texts(documents, benchmark, text).withColumn("contaminated", dirty)
    return joined_by_text(documents, found, text, ["n_words", "n_hit", "items", "contaminated"], "inner")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those in benchmark passages, the items, and the verdict."""
    out = find_contamination(read_table(spark, folder, "documents").select("doc_id", "text"),
                             read_table(spark, folder, "benchmark"))
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
