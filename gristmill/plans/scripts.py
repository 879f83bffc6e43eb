"""Dialogue-script jobs: reassemble files, tokenise with named punctuation, build
the full vocabulary, encode, cut training windows, count n-grams, draw and
generate text.

``script_lines`` holds one row per line of a text file: (path, line_no, line).
Tokens never cross files. Positions are computed with bucketed prefix sums
over (path, line_no), so a file holding a large share of all lines is still
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.random import uniform
from gristmill.functions.text import detokenize, punctuation_tokens
from gristmill.operators.corpus import encode_tokens
from gristmill.operators.ordering import prefix_sum, row_index
from gristmill.operators.sequences import (backoff_probabilities, count_ngrams, draw_from_candidates, fit_backoff_weights,
                                           gather_sequence, top_k_candidates, values_in_context)
from gristmill.session import scratch_path
from gristmill.sources.stored import keep, materialize
from gristmill.sources.tables import read_table

RETURN_TOKEN = "||return||"
PAD_TOKEN = "<PAD>"
#: Lines, with all their tokens, that one task puts in order.
LINES_PER_BUCKET = 200_000


def script_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "script_lines").select("path", "line_no", "line")


def script_corpus_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text per file: its lines in line_no order joined with '\\n', lines unchanged."""
    lines = script_lines(spark, data_dir)
    return (lines.groupBy("path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_l"))
            .select("path", "lines", F.array_join(F.transform("_l", lambda s: s["line"]), "\n").alias("text")))


def _placed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that hold tokens: path, start, place and tokens.

    ``start`` is the position of a line's first token within its file, ``place`` that among the tokens of all files.
    Tokenising the joined text equals tokenising each line and adding a ``||return||`` token after every line but the
    last, so lines are tokenised independently and placed by a prefix sum of token counts. Tokens stay together by
    line: apart, each would carry its path and position through every shuffle.
    """
    lines = script_lines(spark, data_dir)
    # Small results are stored, so that Spark knows their size and needn't shuffle the lines to join them.
    last = keep(lines.groupBy("path").agg(F.max("line_no").alias("_last")), "script-ends")
    toks = (lines.join(last, "path")
            .select("path", "line_no",
                    F.when(F.col("line_no") == F.col("_last"), punctuation_tokens("line"))
                    .otherwise(F.concat(punctuation_tokens("line"), F.array(F.lit(RETURN_TOKEN)))).alias("tokens")))
    toks = keep(toks.withColumn("_n", F.size("tokens")).where("_n > 0"), "script-lines")
    placed = keep(prefix_sum(toks, ["path", "line_no"], "_n", "place", composite=True, rows_per_bucket=LINES_PER_BUCKET)
                  .select("path", "place", "tokens"), "script-places")
    starts = keep(placed.groupBy("path").agg(F.min("place").alias("_start")), "script-starts")
    return placed.join(starts, "path").select("path", (F.col("place") - F.col("_start")).alias("start"), "place", "tokens")


def script_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, pos, token): each file's text tokenised with named punctuation tokens."""
    return _placed_lines(spark, data_dir).select("path", "start", F.posexplode("tokens").alias("_i", "token")).select(
        "path", (F.col("start") + F.col("_i")).cast("int").alias("pos"), "token")


def _vocabulary(lines: DataFrame) -> DataFrame:
    tokens = lines.select("place", F.posexplode("tokens").alias("_i", "token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min(F.col("place") + F.col("_i")).alias("_first"))
    # One row per distinct token; numbering it takes several passes, so keep it rather than count again.
    counts = keep(counts.withColumn("_neg", -F.col("n")), "token-counts")
    # Most tokens occur once, so buckets are cut on the whole order and not on the count alone.
    ranked = row_index(counts, ["_neg", "_first"], "_id", composite=True)
    vocab = ranked.select("token", F.col("_id").cast("int").alias("id"), "n")
    pad = lines.sparkSession.createDataFrame([(PAD_TOKEN, counts.count(), 0)], "token string, id int, n bigint")
    return vocab.unionByName(pad)


def script_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token with an id from 0 by count (ties: first occurrence), then '<PAD>' last with count 0."""
    return _vocabulary(_placed_lines(spark, data_dir))


def _encoded_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Lines that hold tokens as (path, start, ids), and the vocabulary."""
    lines = _placed_lines(spark, data_dir)
    vocab = keep(_vocabulary(lines), "script-vocabulary")
    return keep(encode_tokens(lines, vocab, "place").select("path", "start", "ids"), "script-ids"), vocab


def _whole_files(lines: DataFrame, values: str) -> DataFrame:
    """One row per file with the values of all its lines in one array."""
    return (lines.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("start", F.col(values).alias("v")))).alias("_s"))
            .select("path", F.flatten(F.transform("_s", lambda s: s["v"])).alias(values)))


def script_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: the ids of its tokens in order, and the count."""
    lines, _ = _encoded_lines(spark, data_dir)
    return _whole_files(lines, "ids").select("path", F.size("ids").cast("int").alias("length"), "ids")


def decode_ids(ids_df: DataFrame, vocab: DataFrame, key: str = "path") -> DataFrame:
    """Ids back to tokens through the vocabulary, keeping order."""
    long = ids_df.select(key, F.posexplode("ids").alias("pos", "id"))
    joined = long.join(vocab.select("id", "token"), "id", "left")
    return gather_sequence(joined, key, "pos", "token", "tokens")


def script_training_windows(spark: SparkSession, data_dir: str, length: int = 10, batch: int = 128) -> DataFrame:
    """Every run of ``length`` ids within a file with the id that follows, numbered and batched.

    Windows come from overlapping position blocks, never from one task per file;
    positions are per-file offsets (a prefix sum over files) plus the start.
    """
    lines, _ = _encoded_lines(spark, data_dir)
    per_file = (lines.groupBy("path").agg(F.sum(F.size("ids")).alias("_n"))
                .withColumn("_w", F.greatest(F.col("_n") - F.lit(length), F.lit(0))))
    offsets = keep(prefix_sum(per_file, ["path"], "_w", "_off").select("path", "_off"), "script-offsets")
    in_context = values_in_context(lines.join(offsets, "path"), ["path", "_off"], "start", "ids", length, "pos", "target", "context")
    return (in_context.where(F.col("pos") >= length)
            .select("path", (F.col("pos") - length).cast("int").alias("start"), "context", "target", "_off")
            .withColumn("position", (F.col("_off") + F.col("start")).cast("long")).drop("_off")
            .withColumn("batch", F.floor(F.col("position") / F.lit(batch)).cast("long")))


def _ngrams(lines: DataFrame, max_order: int = 3) -> DataFrame:
    return count_ngrams(values_in_context(lines, ["path"], "start", "ids", max_order - 1), "value", max_order)


def script_ngram_counts(spark: SparkSession, data_dir: str, max_order: int = 3) -> DataFrame:
    """Next-token counts and shares for contexts of 0..max_order-1 preceding tokens."""
    return _ngrams(_encoded_lines(spark, data_dir)[0], max_order)


def _context_key(col: str = "context"):
    return F.array_join(F.transform(F.col(col), lambda x: x.cast("string")), ",")


def top_k_draws(ngrams: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """One drawn target per context among its k likeliest, with u a function of (seed, context)."""
    cands = top_k_candidates(ngrams, ["context"], k)
    cands = cands.withColumn("_u", uniform(seed, _context_key()))
    return draw_from_candidates(cands, ["context"], "_u")


def top_k_token_draw(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Draw a next token for every order-3 context of the script n-gram table."""
    ng = script_ngram_counts(spark, data_dir).where(F.col("order") == 3)
    return top_k_draws(ng, k, seed).select("context", F.col("target").cast("int"))


def script_model_loss(spark: SparkSession, data_dir: str, train_share: float = 0.9, max_order: int = 3) -> DataFrame:
    """Per file the mean loss of the next-token model on the last tenth of its tokens, and that of word frequencies alone.

    The model is fitted on the first ``train_share`` of the tokens of all files. Equal questions are answered once,
    however often they come.
    """
    lines, vocab = _encoded_lines(spark, data_dir)
    cuts = keep(lines.groupBy("path").agg(F.floor(F.sum(F.size("ids")) * F.lit(train_share)).alias("cut")), "script-cuts")
    tokens = keep(values_in_context(lines.join(cuts, "path"), ["path", "cut"], "start", "ids", max_order - 1, value="id")
                  .select("path", "id", "prev", (F.col("pos") < F.col("cut")).alias("trains")), "script-contexts")
    # The first tokens of a file come after tokens that train as well, so their contexts hold as they are.
    ngrams = keep(count_ngrams(tokens.where("trains"), "id", max_order), "script-ngrams")
    held = tokens.where("NOT trains").groupBy("path", F.col("prev").alias("context"), F.col("id").alias("target")).agg(F.count("*").alias("times"))
    size = vocab.count()
    asked = held.select("context", "target").distinct()
    known = backoff_probabilities(asked, ngrams, size, fit_backoff_weights(ngrams, size, max_order))
    known = backoff_probabilities(known, ngrams, size, [], name="frequency")
    known = keep(known, "script-answers")
    mean = lambda p: (F.sum(-F.log(p) * F.col("times")) / F.sum("times"))
    return held.join(known, ["context", "target"]).groupBy("path").agg(
        F.sum("times").alias("held_out"), mean("probability").alias("loss"), mean("frequency").alias("baseline_loss"))


OPTIONS = "array<struct<rank:int,cum_share:double,target:int>>"
STEPS_PER_WRITE = 10


def generate_ids(prompts: DataFrame, ngrams: DataFrame, length: int, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``length`` drawn ids to the array ``ids`` of every row of ``prompts`` (prompt, ids).

    In each step all histories are joined with the likeliest followers of their
    last two tokens and of their last token; the longer context wins, and with
    neither known the likeliest tokens overall are used. The draw depends on
    (seed, prompt, step). Every few steps the histories are written, so a plan
    stays short and a lost executor repeats little.
    """
    spark, root = prompts.sparkSession, scratch_path(prompts.sparkSession, "script-generation")
    options = materialize(spark, lambda: top_k_candidates(ngrams, ["order", "context"], k).groupBy(
        "order", _context_key().alias("key")).agg(F.sort_array(F.collect_list(F.struct("rank", "cum_share", "target")))
                                                  .cast(OPTIONS).alias("options")), root, "candidates", "0")
    after = {n: options.where(F.col("order") == n + 1).select(F.col("key").alias(f"_last{n}"),
                                                              F.col("options").alias(f"_options{n}")) for n in (1, 2)}
    top = options.where("order = 1").first()  # one row of at most k tokens
    overall = F.array(*[F.struct(*map(F.lit, o)) for o in (top.options if top else [])]).cast(OPTIONS)
    back = lambda n: F.get("ids", F.size("ids") - n).cast("string")
    state = prompts
    for step in range(length):
        known = (state.withColumn("_last1", back(1)).withColumn("_last2", F.concat(back(2), F.lit(","), back(1)))
                 .join(after[2], "_last2", "left").join(after[1], "_last1", "left")
                 .withColumn("_from", F.coalesce("_options2", "_options1", overall))
                 .withColumn("_u", uniform(seed, "prompt", F.lit(step))))
        hit = F.get(F.filter("_from", lambda o: o["cum_share"] > F.col("_u")), F.lit(0))
        drawn = F.coalesce(hit, F.try_element_at("_from", F.lit(-1)))["target"]
        state = known.select("prompt", F.concat("ids", F.array(drawn)).alias("ids"))
        if step % STEPS_PER_WRITE == STEPS_PER_WRITE - 1:
            state = materialize(spark, lambda rows=state: rows, root, "histories", str(step))
    return state


def script_generation(spark: SparkSession, data_dir: str, prompts: list[str] | None = None, length: int = 100,
                      k: int = 5, seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """Generate ``length`` tokens after each prompt token with a back-off n-gram model.

    The model is the top-k table of script_ngram_counts (contexts of two, one
    and zero preceding tokens). Default prompts are the three most frequent
    speaker tokens (tokens ending in ':'). A prompt that the scripts do not hold
    is continued from the likeliest tokens overall. Each text is also written to a file of its own, in a folder named
    after its prompt under ``output_dir``, by default a new ``script-texts`` folder in the checkpoint area.
    """
    lines, vocab = _encoded_lines(spark, data_dir)
    if prompts is None:
        asked = vocab.where(F.col("token").endswith(":")).orderBy(F.col("n").desc(), "id").limit(3).select(
            F.col("token").alias("prompt"), "id")
    else:
        asked = (spark.createDataFrame([(p,) for p in prompts], "prompt string").distinct()
                 .join(vocab.select(F.col("token").alias("prompt"), "id"), "prompt", "left"))
    generated = generate_ids(asked.select("prompt", F.array("id").alias("ids")),
                             _ngrams(lines), length, k, seed)
    new = decode_ids(generated.select("prompt", F.slice("ids", 2, length).alias("ids")), vocab, key="prompt")
    words = F.concat(F.array("prompt"), F.coalesce("tokens", F.array().cast("array<string>")))
    texts = generated.select("prompt").join(new, "prompt", "left").select("prompt", words.alias("tokens"))
    out = materialize(spark, lambda: texts.select("prompt", detokenize("tokens").alias("text")),
                      scratch_path(spark, "script-generation"), "texts", "0")
    (out.select("text", F.col("prompt").alias("of")).write.mode("overwrite").partitionBy("of")
     .text(output_dir or scratch_path(spark, "script-texts")))
    return out


def script_detokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's tokens joined back into readable text, marks restored without spaces."""
    return _whole_files(_placed_lines(spark, data_dir), "tokens").select("path", detokenize("tokens").alias("text"))


def _words():
    return F.regexp_extract_all(F.col("line"), F.lit(r"(?U)\S+"), 0)


def script_corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words, line count, mean and max words per line (words split at Unicode white space)."""
    lines = script_lines(spark, data_dir).select(_words().alias("w"))
    per_line = lines.agg(F.count(F.lit(1)).alias("lines"), F.avg(F.size("w")).alias("mean_words"),
                         F.max(F.size("w")).cast("int").alias("max_words"))
    distinct = lines.select(F.explode("w").alias("word")).agg(F.count_distinct("word").alias("distinct_words"))
    # Both sides are single aggregate rows; their four numbers are combined on the driver.
    d, p = distinct.first(), per_line.first()
    return spark.createDataFrame([(d["distinct_words"], p["lines"], p["mean_words"], p["max_words"])],
                                 "distinct_words bigint, lines bigint, mean_words double, max_words int")


def script_distinct_words_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                                 exact_below: int = 150) -> DataFrame:
    """Approximate distinct words per file and overall (HyperLogLog++).

    Estimates under ``exact_below`` are recounted exactly, only for those small
    files, so small counts are exact while large ones stay sketch-sized.
    """
    words = script_lines(spark, data_dir).select("path", F.explode(_words()).alias("word"))
    per_path = words.groupBy("path").agg(F.approx_count_distinct("word", rsd).alias("est"))
    overall = words.agg(F.approx_count_distinct("word", rsd).alias("est")).withColumn("path", F.lit(None).cast("string"))
    small = per_path.where(F.col("est") < exact_below).select("path")
    exact_small = (words.join(small, "path", "left_semi").groupBy("path")
                   .agg(F.count_distinct("word").alias("exact")))
    paths = (per_path.join(exact_small, "path", "left")
             .select("path", F.coalesce("exact", "est").cast("long").alias("distinct_words")))
    total = overall.select("path", "est").first()["est"]
    if total < exact_below:
        total = words.agg(F.count_distinct("word")).first()[0]
    total_row = spark.createDataFrame([(None, int(total))], "path string, distinct_words bigint")
    return paths.unionByName(total_row)


SCRIPT_CORPUS_TEXT_SQL = r"""
SELECT path, count(*) AS lines, string_agg(line, chr(10) ORDER BY line_no) AS text
FROM script_lines GROUP BY path
"""
