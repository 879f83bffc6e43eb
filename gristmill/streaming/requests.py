"""Scoring requests as a Structured Streaming source: validation, deduplication and live scoring.

Requests arrive as Parquet files. Each micro-batch is validated, retried copies
are dropped whenever they come, and results are written per batch id
with overwrite, so a batch replayed after a restart rewrites the same folder:
nothing is lost and nothing is written twice. The checkpoint folder holds the
source offsets and the deduplication state.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.plans.sentiment import fit_sentiment, score_with_pipeline
from gristmill.session import scratch_path
from gristmill.sources.stored import is_complete
from gristmill.sources.tables import table_path

# A request is text when its content type, trimmed and lower-cased, is text/plain,
# optionally followed by ';' and parameters.
TEXT_TYPE = r"^text/plain(;.*)?$"
# For callers who would rather bound the state: copies come at most this long after the first delivery.
RETRY_HORIZON = "6 hours"


def validation_status(content_type: Column, body: Column) -> tuple[Column, Column]:
    """(status, text): 'bad_type', 'bad_encoding', 'empty' or 'ok', and the decoded text of 'ok' bodies."""
    is_text = F.coalesce(F.lower(F.trim(content_type)).rlike(TEXT_TYPE), F.lit(False))
    raw = body.cast("string")
    valid = F.coalesce(F.is_valid_utf8(raw), F.lit(False))
    status = (F.when(~is_text, "bad_type").when(~valid, "bad_encoding")
              .when(raw == "", "empty").otherwise("ok"))
    return status, F.when(status == "ok", raw)


def validate_requests(requests: DataFrame, horizon: str | None = None) -> DataFrame:
    """One row per request (request_id, received_at, status, text).

    By default every id is kept in the deduplication state, so a request counts
    once however late it or a copy of it arrives; the state grows with the number
    of distinct requests. A ``horizon`` bounds the state instead: ids are forgotten
    that long after the newest arrival, and requests older than that are dropped.
    """
    status, text = validation_status(F.col("content_type"), F.col("body"))
    if horizon is None:
        deduped = requests.dropDuplicates(["request_id"])
    else:
        deduped = (requests.withColumn("__arrival", F.col("received_at").cast("timestamp"))
                   .withWatermark("__arrival", horizon)
                   .dropDuplicates(["request_id", "__arrival"]))
    return deduped.select("request_id", "received_at", status.alias("status"), text.alias("text"))


def _is_file(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).isFile()


def request_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The request files under ``path`` read as a stream, with the schema of the files themselves.

    ``path`` is a folder that receives new files, or a single file, which is
    then watched as the only matching name in its folder.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _run(stream: DataFrame, sink, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_validation(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                   horizon: str | None = None) -> None:
    """Validate the stream until all available files are processed.

    Accepted and rejected requests go to ``output_dir/requests/batch=<id>``;
    rejected ones are also copied to ``output_dir/quarantine/batch=<id>``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # written twice, but deduplicated once
        batch.write.mode("overwrite").parquet(f"{output_dir}/requests/batch={batch_id}")
        batch.where(F.col("status") != "ok").write.mode("overwrite").parquet(
            f"{output_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    _run(validate_requests(request_stream(spark, source), horizon), sink, checkpoint_dir, "request-validation")


def score_request_validation(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             checkpoint_dir: str | None = None) -> DataFrame:
    """Every distinct request with its status and decoded text, as written by the validation stream."""
    out = output_dir or scratch_path(spark, "request-validation")
    run_validation(spark, table_path(data_dir, "score_requests"), out,
                   checkpoint_dir or f"{out}-checkpoint")
    return spark.read.parquet(f"{out}/requests").select("request_id", "received_at", "status", "text")


LATENCY = ("batch_id bigint, rows bigint, rejects bigint, written_at timestamp_ntz, mean_seconds double, "
           "max_seconds double")


def write_latency(batch: DataFrame, batch_id: int, written_at: datetime, path: str) -> None:
    """One row for a batch whose results were completely written at ``written_at``, in UTC; none for an empty batch."""
    waited = F.lit(written_at).cast("timestamp_ntz") - F.col("received_at").cast("timestamp_ntz")
    seconds = waited.cast("interval second").cast("decimal(18,6)").cast("double")
    row = batch.agg(F.count("*").alias("rows"), F.count_if(F.col("status") != "ok").alias("rejects"),
                    F.avg(seconds).alias("mean_seconds"), F.max(seconds).alias("max_seconds")).where("rows > 0")
    names = [f.split()[0] for f in LATENCY.split(", ")]
    (row.select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(written_at).cast("timestamp_ntz").alias("written_at"),
                "*").select(names).write.mode("overwrite").parquet(path))


def run_scoring(spark: SparkSession, model: PipelineModel, source: str, output_dir: str, checkpoint_dir: str,
                horizon: str | None = None, max_files: int | None = None) -> None:
    """Validate and score the stream; predictions go to ``output_dir/predictions/batch=<id>``.

    Only 'ok' requests reach the pipeline; the others keep a null prediction. When the results of a batch are
    complete, how long its requests waited is written to ``output_dir/latency/batch=<id>``. That ends the batch: if it
    comes again after a restart, neither its results nor its times change.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        ledger = f"{output_dir}/latency/batch={batch_id}"
        if is_complete(spark, ledger):
            batch.write.format("noop").mode("overwrite").save()  # the stream's own state still needs its rows
            return
        batch = batch.persist()
        ok = batch.where(F.col("status") == "ok").select("request_id", "status", F.col("text"))
        scored = score_with_pipeline(model, ok).select("request_id", "status", "prediction")
        rejected = batch.where(F.col("status") != "ok").select(
            "request_id", "status", F.lit(None).cast("int").alias("prediction"))
        scored.unionByName(rejected).write.mode("overwrite").parquet(f"{output_dir}/predictions/batch={batch_id}")
        write_latency(batch, batch_id, datetime.now(timezone.utc).replace(tzinfo=None), ledger)
        batch.unpersist()

    _run(validate_requests(request_stream(spark, source, max_files), horizon), sink, checkpoint_dir, "request-scoring")


def _score_reviews(spark: SparkSession, data_dir: str, model_dir: str | None, output_dir: str | None,
                   checkpoint_dir: str | None) -> str:
    """Score all requests and return the folder of the results."""
    model = PipelineModel.load(model_dir or fit_sentiment(spark, data_dir))
    out = output_dir or scratch_path(spark, "request-scoring")
    run_scoring(spark, model, table_path(data_dir, "score_requests"), out, checkpoint_dir or f"{out}-checkpoint")
    return out


def review_stream_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                          output_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Prediction (0 or 1, null when rejected) for every distinct request, from the saved sentiment pipeline.

    Without ``model_dir`` the pipeline is first fitted on the review corpus in
    ``data_dir`` and saved.
    """
    out = _score_reviews(spark, data_dir, model_dir, output_dir, checkpoint_dir)
    return spark.read.parquet(f"{out}/predictions").select("request_id", "status", "prediction")


def review_stream_latency(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                          output_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Per micro-batch of the scoring stream: new requests, rejects, and seconds from arrival to written result."""
    out = _score_reviews(spark, data_dir, model_dir, output_dir, checkpoint_dir)
    return read_latency(spark, out)


def read_latency(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latency table that ``run_scoring`` keeps under ``output_dir``."""
    return spark.read.schema(LATENCY).option("recursiveFileLookup", "true").parquet(f"{output_dir}/latency")


# Validation of every distinct request over the same table read as a batch (DuckDB).
SCORE_REQUEST_VALIDATION_SQL = r"""
SELECT request_id, received_at,
  CASE WHEN NOT coalesce(regexp_matches(lower(trim(content_type)), '^text/plain(;.*)?$'), false) THEN 'bad_type'
       WHEN try(decode(body)) IS NULL THEN 'bad_encoding'
       WHEN decode(body) = '' THEN 'empty' ELSE 'ok' END AS status,
  CASE WHEN status = 'ok' THEN decode(body) END AS text
FROM (SELECT DISTINCT * FROM score_requests)
"""
