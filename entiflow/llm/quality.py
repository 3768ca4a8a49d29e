"""Quality rules for documents: simple counts and divergence from the language at large.

A document is compared with all documents of its language: how its characters fall into
classes, and how often it uses the language's most common words. The Jensen-Shannon
distance between its histogram and the language's is near 0 for ordinary prose and 1 for
histograms without overlap. Tables, word lists, shouting and random letters stand out.

Everything is computed by built-in functions inside a document's row. Only word and
character counts of whole languages are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from entiflow.session import discard, materialize
from entiflow.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
BLANKS = "\t\n\x0b\x0c\r"
#: The most frequent words are a language's common words; all others share one place.
COMMON_WORDS = 24
#: A language with fewer documents than this is no reference for them; they are judged by all documents.
MIN_DOCUMENTS = 20
#: Largest distances of an acceptable document, and the lengths from which they are judged.
MAX_CHARACTER_DISTANCE, MIN_CHARACTERS = 0.32, 200
MAX_WORD_DISTANCE, MIN_JUDGED_WORDS = 0.45, 50
#: Parts that each document adds to the histograms of its language.
DOCUMENT_WEIGHT = 1_000_000
#: Classes of characters besides small letters; each is counted in what the ones before it have left.
CLASSES = {"mark": r"\p{Punct}+", "capital": "[A-Z]+", "letter": r"\p{L}+", "digit": "[0-9]+"}
RULES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance", "word_distance",
         "base_failed", "kept")


def words_of(text: Column) -> Column:
    """The runs of anything but ASCII white space."""
    return F.array_remove(F.split(reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), BLANKS, text), " "), "")


def with_characters(documents: DataFrame) -> DataFrame:
    """Adds ``n_characters``, how many characters fall into each class (small letters, ``CLASSES``, others), and ``n_symbols``."""
    blanks = F.length("text") - F.length(reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), " " + BLANKS, F.col("text")))
    out = (documents.withColumn("word_chars", (F.length("text") - blanks).cast("long"))
           .withColumn("rest", F.regexp_replace("text", r"[a-z \t-\r]+", ""))
           .withColumn("n_symbols", F.regexp_count("rest", F.lit(SYMBOLS)).cast("long")))
    left, lengths = "rest", [F.length("rest")]
    for name, pattern in CLASSES.items():
        out = out.withColumn(name, F.regexp_replace(left, pattern, ""))
        left = name
        lengths.append(F.length(name))
    sizes = [a - b for a, b in zip([F.col("word_chars"), *lengths], [*lengths, F.lit(0)])]
    return out.withColumn("n_characters", F.array(*(n.cast("long") for n in sizes))).drop("rest", *CLASSES)


def shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: F.try_divide(n, total))


def language_references(documents: DataFrame) -> DataFrame:
    """For every ``lang`` the shares of its character classes and of its most common words.

    Every document weighs the same, so that a few huge ones can't pass for their language.
    ``common`` holds the words, ``word_shares`` their shares and that of all other words.
    Documents without a language count as one language. A language with too few documents,
    which would be compared with little but themselves, gets the figures of all documents.
    """
    key, nothing = ["whole", "lang"], F.lit(None).cast("string")
    places = [f"c{i}" for i in range(len(CLASSES) + 2)]
    characters = with_characters(documents.select("lang", "text")).filter("word_chars > 0").groupBy("lang").agg(
        F.count("*").alias("documents"), *[F.expr(f"sum({DOCUMENT_WEIGHT} * n_characters[{i}] div word_chars)").alias(c) for i, c in enumerate(places)])
    words = documents.select("lang", words_of(F.col("text")).alias("words"))
    words = words.select("lang", (F.lit(float(DOCUMENT_WEIGHT)) / F.greatest(F.size("words"), F.lit(1))).alias("weight"), F.explode("words").alias("word"))
    # Written once, as shares, ranks and the sums over all languages read it.
    counted = materialize(words.groupBy("lang", "word").agg(F.sum("weight").alias("count")), "words")

    def with_whole(parts: DataFrame, group: list[str], values: list[str]) -> DataFrame:
        """The rows of every language and, marked as ``whole``, their sums over all languages."""
        sums = parts.groupBy(*group).agg(*[F.sum(v).alias(v) for v in values])
        return parts.withColumn("whole", F.lit(False)).unionByName(sums.withColumns({"whole": F.lit(True), "lang": nothing}))

    characters = with_whole(characters, [], ["documents", *places]).select(*key, "documents", bound(
        F.array(*places), lambda n: shares(n, F.aggregate(n, F.lit(0).cast("long"), lambda a, x: a + x))).alias("character_shares"))
    # Rounded, so that the order of adding can't decide between words that are equally common.
    counts = with_whole(counted, ["word"], ["count"]).withColumn("count", F.round("count", 3))
    ranked = Window.partitionBy(*key).orderBy(F.desc("count"), "word")
    top = counts.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= COMMON_WORDS)
    top = top.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top"))
    # Every document with words adds the same weight, so the sum of all words needs no further pass.
    known = F.coalesce(shares(F.col("top.count"), F.col("documents") * F.lit(float(DOCUMENT_WEIGHT))), F.array().cast("array<double>"))
    found = materialize(characters.alias("a").join(top.alias("b"), F.expr("a.whole = b.whole AND a.lang <=> b.lang"), "left").select(
        "a.whole", "a.lang", "documents", F.struct(
            "character_shares", F.coalesce("top.word", F.array().cast("array<string>")).alias("common"),
            F.concat(known, F.array(1 - F.aggregate(known, F.lit(0.0), lambda a, x: a + x))).alias("word_shares")).alias("reference")), "references")
    discard(counted)
    every = found.filter("whole").select(F.col("reference").alias("every"))
    return found.filter("NOT whole").crossJoin(F.broadcast(every)).select(
        F.col("lang").alias("reference_lang"), F.when(F.col("documents") < MIN_DOCUMENTS, F.col("every")).otherwise(F.col("reference")).alias("r")).select(
        "reference_lang", "r.*")


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms whose places add up to 1."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total, F.lit(0.0)) / 2)


def bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeat_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words found twice or more."""
    def windows(hashes: Column) -> Column:
        rolling = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))
        return F.slice(rolling, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))

    def places(placed: Column) -> Column:
        def same(e: Column, i: Column) -> Column:
            return F.coalesce(F.get(placed, i)["hash"] == e["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(placed, lambda e, i: same(e, i - 1) | same(e, i + 1)), lambda e: e["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def in_repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        # Most texts repeat no window and need no sort.
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), bound(bound(placed, places), covered)).otherwise(0)

    return bound(bound(F.transform(words, lambda w: F.xxhash64(w)), windows), in_repeated)


def rate_documents(documents: DataFrame) -> DataFrame:
    """The documents with the counts, distances and verdicts of all rules.

    ``kept`` is false for documents that fail a base rule (too few words, or too many in
    repeated windows) and for those that are long enough to judge and too far from their
    language. Null and empty texts have no words and fail. Every row is rated by itself,
    repeated rows alike. A distance that is not judged is null.
    """
    whole = documents.select(F.struct("*").alias("document"), "lang", F.coalesce("text", F.lit("")).alias("text"))
    references = materialize(language_references(whole), "languages")
    rated = with_characters(whole).withColumn("words", words_of(F.col("text")))
    rated = rated.withColumn("n_repeat_words", repeat_words(F.col("words")).cast("long"))
    rated = rated.join(references, F.expr("lang <=> reference_lang"), "left")
    # Common words are taken away one after the other, most frequent first, so that each has fewer left to look at.
    # The counts come out whole: an expression used twice would be computed for each use once a filter follows.
    counts = F.aggregate(
        F.coalesce("common", F.array().cast("array<string>")), F.struct(F.col("words").alias("rest"), F.array().cast("array<int>").alias("sizes")),
        lambda a, word: F.struct(F.array_remove(a["rest"], word).alias("rest"), F.concat(a["sizes"], F.array(F.size(a["rest"]))).alias("sizes")),
        lambda a: bound(F.concat(a["sizes"], F.array(F.size(a["rest"]))), lambda sizes: F.transform(
            sizes, lambda size, i: size - F.coalesce(F.get(sizes, i + 1), F.lit(0)))))
    rated = rated.select(
        "document", "character_shares", "word_shares", "n_characters", "word_chars", "n_symbols", "n_repeat_words",
        F.size("words").cast("long").alias("n_words"), counts.alias("counts"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" " + BLANKS))) > 0).alias("lines"))
    distances = {
        "character_distance": F.when(F.col("word_chars") >= MIN_CHARACTERS, js_distance(
            shares(F.col("n_characters"), F.col("word_chars")), F.col("character_shares"))),
        "word_distance": F.when(F.col("n_words") >= MIN_JUDGED_WORDS, js_distance(
            shares(F.col("counts"), F.col("n_words")), F.col("word_shares")))}
    rated = rated.withColumns({
        **distances, "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))})
    near = (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return rated.withColumn("kept", ~F.col("base_failed") & near).select("document", *RULES)


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that all rules keep, with their own columns."""
    return rate_documents(documents).filter("kept").select("document.*")


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    return rate_documents(read_table(spark, data_dir, "documents")).select("document.doc_id", *RULES)
