"""Mix sources to target weights by Pareto order sampling.

Sources share a number of words by weight; a source never gives more than
``cap`` times what it has, and what it cannot give goes to the others. Within a
source every document is first taken a whole number of times for certain. The
rest of the target is sampled with unequal odds: the odds that a document is
taken once more grow with the square root of its length, up to certainty, with one factor for each
source, so that the expected words are what the target lacks. Each document draws
random odds, which are divided by its odds of inclusion, and documents are taken in
that order until the target is reached, the last one in part. The draw is a fixed
hash of seed, id and text, so every run and every partitioning gives the same mix.

No window ever holds a whole source. Words are summed by source and slice of
the random order first, which finds the slice where the target is reached; only
that slice is put in order. The number of slices grows with the documents.

Null texts have no words and are never taken. A null source is a source of its
own, last in order. Repeated rows draw alike and share alike. An empty table
gives an empty mix. Only ``doc_id``, ``text`` and ``source`` are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.llm.columns import GAP, WORD, read_table, stored, word_count
from gristmill.operators.ordering import row_index

#: Documents in one slice of the random order, on average, and the least number of slices.
PER_SLICE, SLICES = 100_000, 1024


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Add ``target`` to a table of sources and their ``source_size``.

    All sources together should give ``share`` times their words. The level is
    the number of words for one unit of weight; sources whose level would pass
    their cap are set to it, and the level rises for the others until none is above.
    """
    named = row_index(sources.where(F.col("source").isNotNull()), ["source"], "place")
    nameless = sources.where(F.col("source").isNull()).withColumn("place", F.lit(named.count()).cast("long"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    placed = stored(named.unionByName(nameless).withColumn("weight", weight)
                    .withColumn("most", cap * F.col("source_size")), "source-weights")
    total, most = placed.agg(F.sum("source_size"), F.sum("most")).first()
    wanted, level = min(share * (total or 0), most or 0.0), 0.0
    while True:
        full = F.col("most") < F.lit(level) * F.col("weight")
        given, weight_left = placed.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                        F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        new = (wanted - given) / weight_left if weight_left else level
        if new <= level:
            break
        level = new
    return placed.withColumn("target", F.least("most", F.lit(level) * F.col("weight")))


def _draw(seed: int) -> Column:
    """A value in (0, 1) from the seed and the document."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 12)
    return (bits + 0.5) / F.lit(float(1 << 52))


def _length_class(size: Column) -> Column:
    """Documents whose lengths have as many binary digits have equal odds."""
    return F.length(F.bin(size))


def _chance(factor: Column, size: Column) -> Column:
    """The odds of inclusion: the factor of the source times the square root of the typical length of the class."""
    return F.when(size > 0, F.least(F.lit(1.0), factor * F.pow(F.lit(2.0), _length_class(size) / 2))).otherwise(0.0)


def inclusion_factors(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``factor`` to sources: with it, the expected words of a sample are those that are ``missing``.

    Longer documents reach certainty first. For each number of classes that have reached it, the others share what is
    left; the first number that leaves none of the others above certainty is right.
    """
    classes = (sized.where("size > 0").groupBy("source", _length_class(F.col("size")).alias("class"))
               .agg(F.sum("size").alias("words"), F.pow(F.lit(2.0), F.col("class") / 2).alias("weight")))
    listed = classes.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("weight", "words")), False).alias("own"))
    total = lambda part, value: F.aggregate(part, F.lit(0.0), lambda a, c: a + value(c))
    rest = lambda i: F.slice("own", i + 1, F.size("own"))
    factor = lambda i: ((F.col("missing") - total(F.slice("own", F.lit(1), i), lambda c: c["words"]))
                        / total(rest(i), lambda c: c["words"] * c["weight"]))
    fits = F.filter(F.transform(F.sequence(F.lit(0), F.size("own") - 1), lambda i: F.struct(
        factor(i).alias("factor"), F.get("own", i)["weight"].alias("weight"))),
        lambda f: f["factor"] * f["weight"] <= 1 + 1e-12)
    return (_on_source(sources, listed, "left")
            .withColumn("factor", F.coalesce(F.get(fits, F.lit(0))["factor"], F.lit(0.0))).drop("own"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: float = 2.0,
                seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Sizes and random draws of all documents, and per source what to take.

    ``copies`` is the certain number of whole copies. Documents whose rank lies
    below ``cut`` are taken once more; those at ``cut`` give ``part`` of their words.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               _draw(seed).alias("draw")), "document-sizes")
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")),
                    "source-sizes")
    slices = max(SLICES, (totals.agg(F.max("n")).first()[0] or 0) // PER_SLICE)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (source_targets(totals.drop("n"), weights, share, cap)
               .withColumn("copies", F.floor(rate).cast("long"))
               .withColumn("missing", F.col("target") - F.col("copies") * F.col("source_size"))
               .select("source", "source_size", "target", "copies", "missing"))
    sources = stored(inclusion_factors(sized, sources), "inclusion-factors")
    ranked = (_on_source(sized.where("size > 0"), sources.select("source", "factor", "missing").where("missing > 0"))
              .withColumn("rank", _rank(F.col("draw"), F.col("size")))
              .withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * slices).cast("int")))
    by_slice = ranked.groupBy("source", "slice", "missing").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    reached = (by_slice.withColumn("upto", upto)
               .where((F.col("upto") >= F.col("missing")) & (F.col("upto") - F.col("words") < F.col("missing")))
               .select("source", F.col("slice").alias("last"),
                       (F.col("missing") - F.col("upto") + F.col("words")).alias("left")))
    inside = _on_source(ranked, stored(reached, "reached-slices")).where("slice = last")
    in_order = Window.partitionBy("source").orderBy("rank")
    ties = inside.groupBy("source", "rank", "left").agg(F.sum("size").alias("words"))
    cut = (ties.withColumn("upto", F.sum("words").over(in_order))
           .where((F.col("upto") >= F.col("left")) & (F.col("upto") - F.col("words") < F.col("left")))
           .select("source", F.col("rank").alias("cut"),
                   ((F.col("left") - F.col("upto") + F.col("words")) / F.col("words")).alias("part")))
    plan = _on_source(sources, cut, "left").select(
        "source", "source_size", "target", "copies", "factor", "cut", F.coalesce("part", F.lit(0.0)).alias("part"))
    return sized, stored(plan, "mixing-plan")


def _rank(draw: Column, size: Column) -> Column:
    """Random odds over the odds of inclusion, by which Pareto sampling orders documents; 0 for certain ones."""
    chance = _chance(F.col("factor"), size)
    return F.when(chance > 0, (draw / (1 - draw)) * (1 - chance) / chance)


def _on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, null matching null, keeping one source column."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def _taken() -> Column:
    rank = _rank(F.col("draw"), F.col("size"))
    once_more = (F.when(rank < F.col("cut"), F.col("size"))
                 .when(rank == F.col("cut"), F.round(F.col("part") * F.col("size")).cast("long")).otherwise(0))
    return F.col("copies") * F.col("size") + once_more


def mix_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it, one cut after its share of words."""
    _, plan = mixing_plan(docs, seed=seed, **options)
    rows = docs.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"),
                       _draw(seed).alias("draw"))
    taken = _on_source(rows, plan).withColumn("taken", _taken()).where("taken > 0")
    copies = taken.select("row", "size", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size"))))
                          .alias("copy"), "taken")
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    first_words = F.concat(F.lit(f"^(?:(?:{GAP})?+{WORD}+){{"), words.cast("string"), F.lit("}+"))
    start = F.call_function("regexp_extract", F.col("row.text"), first_words, F.lit(0))
    text = F.when(words < F.col("size"), start).otherwise(F.col("row.text"))
    new = {"text": text, "n_chars": F.when(words < F.col("size"), F.length(start).cast("long"))
           .otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return copies.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, its source's words and target, and how many words the mix takes of it."""
    sized, plan = mixing_plan(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return _on_source(sized, plan).select("doc_id", "size", "source_size", "target", _taken().alias("taken"), "source")
