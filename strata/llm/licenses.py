"""Licence phrases, notices and whole licence texts, found by diagonal voting.

Every word of a text starts a run of words, which is joined with the runs of a small table of
templates. A hit at word ``i`` of the text and ``j`` of the template votes for the diagonal
``i - j``: where a template stands unchanged, all its runs vote for one diagonal. Words added
or left out shift the rest to a neighbouring diagonal, so neighbours are merged.

A merged span is then verified: it must cover enough of its template, be about as long, and
hold each phrase that the template can't do without, word for word and in its place. So a
notice of one version never counts as another's.

The template table is fixed and small and is broadcast, so texts are never shuffled:
only hits are. All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.license_texts import NOTICES, PHRASES
from strata.llm.words import WORD_PATTERN

# Words that runs are looked up by, and words of a notice's run that must agree.
GRAM = 2
RUN = 3

# Share of a notice's word runs that a span must cover, and how far diagonals may shift.
COVERAGE = 0.75
SHIFT = 3


def _runs(words: Column, length: int) -> Column:
    """For every two neighbouring words, in order: the ``length`` words from there on, or as many
    as are left, each followed by a blank."""
    places = F.when(F.size(words) >= GRAM, F.sequence(F.lit(0), F.size(words) - GRAM)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat_ws(" ", *(F.get(words, i + j) for j in range(length)), F.lit("")))


def _gram(run: str) -> Column:
    return F.xxhash64(F.substring_index(run, " ", GRAM))


def templates(spark: SparkSession) -> DataFrame:
    """One row per word run of each phrase and notice. Bit ``k`` of ``holds`` is set if the run
    contains the ``k``-th phrase that its notice can't do without; ``needed`` has all these bits."""
    rows = [(t, label, True, []) for t, label in PHRASES] + [(t, label, False, list(must)) for t, label, must in NOTICES]
    texts = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "template int, text string, label string, exact boolean, must array<string>")
    words = texts.withColumns({"words": words_in("text"), "length": F.when(F.col("exact"), GRAM).otherwise(RUN)})
    words = words.withColumn("must", F.transform("must", lambda m: F.concat_ws(" ", F.lit(""), _words(m), F.lit(""))))
    runs = F.when(F.col("exact"), _runs(F.col("words"), GRAM)).otherwise(_runs(F.col("words"), RUN))
    placed = words.withColumn("grams", F.size("words") - F.col("length") + 1).select("*", F.posexplode(runs).alias("place", "template_run"))
    bits = F.transform("must", lambda m, k: F.when(F.contains(F.concat(F.lit(" "), "template_run"), m), F.pow(F.lit(2), k)).otherwise(0.0))
    return placed.where(F.col("place") < F.col("grams")).select(
        "template", "label", "exact", "length", "grams", "place", "template_run", _gram("template_run").alias("gram"),
        F.aggregate(bits, F.lit(0.0), lambda a, b: a + b).cast("int").alias("holds"),
        (F.pow(F.lit(2), F.size("must")) - 1).cast("int").alias("needed"),
    )


def _words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD_PATTERN), F.lit(0))


def words_in(text: str) -> Column:
    """Words of the text with A-Z in lower case; null has none."""
    return _words(F.col(text))


def license_spans(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every licence span of every text, and one row with a null ``label`` for each text:
    ``_row`` (tells rows of ``docs`` apart), ``key``, ``n_words``, ``label``, ``exact``,
    ``first_word``, ``last_word`` and ``coverage``."""
    spark = docs.sparkSession
    # The row that reports a text itself is its run number -1, which is empty as no other
    # run is; it joins a template of its own.
    table = templates(spark)
    marker = spark.createDataFrame([(-1, None, False, 1, 1, -1, "", 0, 0)], table.drop("gram").schema).withColumn("gram", _gram("template_run"))
    table = F.broadcast(table.unionByName(marker))
    words = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key), words_in(text).alias("words"))
    # Words are counted before the runs become rows, since each row would carry all words along.
    counted = words.select(
        "_row", key, F.size("words").cast("bigint").alias("n_words"), F.concat(F.array(F.lit("")), _runs(F.col("words"), RUN)).alias("runs")
    )
    runs = counted.select("_row", key, "n_words", F.posexplode("runs").alias("at", "run")).withColumns({"at": F.col("at") - 1, "gram": _gram("run")})
    found = ["template", "label", "exact", "length", "grams", "needed"]
    hits = runs.join(table, "gram").where(F.startswith("run", "template_run")).select("_row", key, "n_words", *found, "at", "place", "holds")
    # A text's hits are few against its words; from here on they stay in one partition.
    hits = hits.repartition("_row")
    diagonals = hits.groupBy("_row", key, "n_words", *found, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("at").alias("from_word"), F.max("at").alias("to_word"), F.bit_or("holds").alias("holds")
    )
    in_order = Window.partitionBy("_row", "template").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(in_order)
    apart = F.col("exact") | F.coalesce(shift > SHIFT, F.lit(True))
    merged = (
        diagonals.withColumn("group", F.sum(apart.cast("int")).over(in_order))
        .groupBy("_row", key, "n_words", *found, "group")
        .agg(
            F.sum("votes").alias("votes"), F.min("from_word").alias("first_word"), F.max("to_word").alias("to_word"),
            F.bit_or("holds").alias("holds"),
        )
    )
    coverage = F.least(F.lit(1.0), F.col("votes") / F.col("grams"))
    length = F.col("to_word") - F.col("first_word") + 1
    # A true span is about as long as its template; scattered votes are not.
    whole = F.when(F.col("exact"), F.col("votes") == F.col("grams")).otherwise(
        (coverage >= COVERAGE) & (length <= F.col("grams") + 2 * SHIFT) & (F.col("holds") == F.col("needed"))
    )
    return merged.where(whole).select(
        "_row", key, "n_words", "label", "exact",
        F.col("first_word").cast("bigint").alias("first_word"),
        (F.col("to_word") + F.col("length") - 1).cast("bigint").alias("last_word"),
        coverage.alias("coverage"),
    )


def license_scan(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, from 0; else null), ``base_labels``,
    ``labels`` (with those of notices) and ``score`` (best coverage, from 0 to 1).

    Empty and null texts have no words and no labels. Repeated rows are reported each.
    """
    base, named = F.col("exact"), F.col("label").isNotNull()

    def joined(label: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.collect_set(label)))

    return (
        license_spans(docs, key=key, text=text)
        .groupBy("_row", key)
        .agg(
            F.max("n_words").alias("n_words"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first_word"))).alias("first_word"),
            F.max(F.when(base, F.col("first_word"))).alias("last_word"),
            joined(F.when(base, F.col("label"))).alias("base_labels"),
            joined(F.col("label")).alias("labels"),
            F.max(F.when(named, F.col("coverage")).otherwise(0.0)).alias("score"),
        )
        .drop("_row")
    )
