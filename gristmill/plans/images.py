"""Image-file jobs: decode raw files into a catalogue, and turn pixels into tensors.

``image_files`` holds raw file bytes as listed from storage. Decoding runs in
Arrow batches on the executors (one pass per image, no shuffle); the
catalogue keeps geometry and the folder-derived collection, split and label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType)

from gristmill.functions import pixels as image_ops
from gristmill.functions import png
from gristmill.functions.random import uniform
from gristmill.session import scratch_path, ship_package
from gristmill.sources.stored import materialize
from gristmill.sources.tables import read_table

DECODED = StructType([
    StructField("ok", BooleanType()), StructField("reason", StringType()),
    StructField("height", IntegerType()), StructField("width", IntegerType()),
    StructField("channels", IntegerType()), StructField("pixels", BinaryType()),
])
TENSOR = ArrayType(FloatType())
DIGIT_MEAN, DIGIT_STD = 0.13, 0.31


Decoder = Callable[[bytes | None], np.ndarray]


#: Images whose pixels a task holds at a time. Files are small and come by the thousand, their pixels are not.
IMAGES_AT_ONCE = 32


def _decode_udf(decode: Decoder):
    def one(data: bytes | None) -> tuple:
        try:
            img = decode(bytes(data) if data is not None else None)
            return True, None, *img.shape, img.tobytes()
        except png.DecodeError as e:
            return False, e.reason, None, None, None, None

    @F.pandas_udf(DECODED)
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for content in batches:
            for at in range(0, len(content), IMAGES_AT_ONCE):
                yield pd.DataFrame([one(data) for data in content[at:at + IMAGES_AT_ONCE]], columns=DECODED.names, dtype=object)

    return decoded


def decode_images(files: DataFrame, content: str = "content", decode: Decoder = png.decode) -> DataFrame:
    """Add a ``decoded`` struct (ok, reason, height, width, channels, channel-last pixel bytes).

    The built-in decoder reads 8-bit PNG files. For other formats pass ``decode``,
    which turns a file's bytes into a (height, width, channels) uint8 array or
    raises ``png.DecodeError`` with a reason.

    The decoder is declared non-deterministic, so a later filter on its result
    is not pushed below it, which would decode every image twice.
    """
    ship_package()
    return files.withColumn("decoded", _decode_udf(decode).asNondeterministic()(F.col(content)))


PATH_COLLECTION = r"(^|/)images/([^/]+)/"
PATH_DIGIT = r"(^|/)images/digits/([^/]+)/([0-9]+)/"


def _catalog_columns():
    collection = F.regexp_extract("path", PATH_COLLECTION, 2)
    is_digit = collection == "digits"
    split = F.when(is_digit, F.nullif(F.regexp_extract("path", PATH_DIGIT, 2), F.lit("")))
    label = F.when(is_digit, F.nullif(F.regexp_extract("path", PATH_DIGIT, 3), F.lit("")).cast("int"))
    return [F.nullif(collection, F.lit("")).alias("collection"), split.alias("split"), label.alias("label")]


def decoded_catalog(spark: SparkSession, data_dir: str, collections: list[str] | None = None,
                    decode: Decoder = png.decode) -> DataFrame:
    """Every file with its decode result and folder-derived fields (valid and invalid).

    With ``collections`` only files of those folders are read and decoded.
    """
    files = read_table(spark, data_dir, "image_files").select("image_id", "path", *_catalog_columns(), "content")
    if collections is not None:
        files = files.where(F.col("collection").isin(collections))
    return decode_images(files, decode=decode).drop("content")


def image_catalog(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None,
                  decode: Decoder = png.decode) -> DataFrame:
    """Valid images with geometry, collection, split and label.

    Undecodable files are listed with path and reason under ``quarantine_dir``,
    by default a new ``image-quarantine`` folder in the checkpoint area.
    """
    decoded = decoded_catalog(spark, data_dir, decode=decode).select(
        "image_id", "path", "collection", "split", "label", "decoded.height", "decoded.width", "decoded.channels",
        "decoded.ok", "decoded.reason")
    cat = materialize(spark, lambda: decoded, scratch_path(spark, "images"), "catalog", "0")
    cat.where(~F.col("ok")).select("image_id", "path", "reason").write.mode("overwrite").parquet(
        quarantine_dir or scratch_path(spark, "image-quarantine"))
    return cat.where("ok").drop("ok", "reason")


def _valid_pixels(spark: SparkSession, data_dir: str, collection: str) -> DataFrame:
    cat = decoded_catalog(spark, data_dir, [collection])
    return cat.where(F.col("decoded.ok")).select("image_id", "split", "label", "decoded.*")


def _tensor_udf(mean: float, std: float, size: int | None = None):
    """Pixel bytes -> channel-first float32 tensor of (value / 255 - mean) / std.

    With ``size``, the short side is first brought to that length and the middle square kept.
    """
    @F.pandas_udf(TENSOR)
    def to_tensor(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
        res = []
        for b, hh, ww, cc in zip(pixels, h, w, c):
            img = np.frombuffer(b, dtype=np.uint8).reshape(int(hh), int(ww), int(cc))
            if size:
                img = image_ops.centre_crop(image_ops.resize_short(img, size), size)
            res.append(image_ops.normalise(img, mean, std).ravel())
        return pd.Series(res)

    return to_tensor


def digit_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit images as (b / 255 - 0.13) / 0.31, channel-first, with label and split."""
    ship_package()
    px = _valid_pixels(spark, data_dir, "digits")
    udf = _tensor_udf(DIGIT_MEAN, DIGIT_STD)
    return px.select("image_id", "split", "label",
                     F.array(F.col("channels"), F.col("height"), F.col("width")).alias("shape"),
                     udf("pixels", "height", "width", "channels").alias("data"))


def face_training_tensors(spark: SparkSession, data_dir: str, size: int = 32) -> DataFrame:
    """The middle square of each face at size x size, channel-first floats scaled onto [-1, 1]."""
    ship_package()
    px = _valid_pixels(spark, data_dir, "faces")
    udf = _tensor_udf(0.5, 0.5, size)
    return px.select("image_id", F.array(F.col("channels"), F.lit(size), F.lit(size)).alias("shape"),
                     udf("pixels", "height", "width", "channels").alias("data"))


ROUND_TRIP = StructType([StructField("x_min", DoubleType()), StructField("x_max", DoubleType()),
                         StructField("changed", LongType())])


@F.pandas_udf(ROUND_TRIP)
def _round_trip(pixels: pd.Series) -> pd.DataFrame:
    rows = []
    for b in pixels:
        v = np.frombuffer(b, dtype=np.uint8)
        x = v.astype(np.float32) / np.float32(255) * np.float32(2) - np.float32(1)
        back = np.clip(np.floor((x + np.float32(1)) * np.float32(255) / np.float32(2)), 0, 255).astype(np.uint8)
        rows.append((float(x.min()), float(x.max()), int((back != v).sum())))
    return pd.DataFrame(rows, columns=["x_min", "x_max", "changed"])


def image_pixel_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes -> [-1, 1] floats -> bytes for face images: the range and how many bytes change."""
    ship_package()
    px = _valid_pixels(spark, data_dir, "faces")
    return px.select("image_id", _round_trip("pixels").alias("r")).select("image_id", "r.*")


FLOAT_BELOW_ONE = float(np.nextafter(np.float32(1), np.float32(0)))


def random_vectors(spark: SparkSession, n: int, dim: int = 100, seed: int = 42) -> DataFrame:
    """(id, z): ``n`` vectors of ``dim`` floats uniform in [-1, 1), a function of (seed, id, position)."""
    ids = spark.range(n)
    z = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                    lambda p: F.least((uniform(seed, F.col("id"), p) * 2 - 1).cast("float"),
                                      F.lit(FLOAT_BELOW_ONE).cast("float")))
    return ids.select(F.col("id").cast("long"), z.alias("z"))


def latent_vectors(spark: SparkSession, data_dir: str, n: int | None = None, dim: int = 100,
                   seed: int = 42) -> DataFrame:
    """Latent vectors for a generator, one per face image unless ``n`` is given."""
    if n is None:
        n = decoded_catalog(spark, data_dir, ["faces"]).where("decoded.ok").count()
    return random_vectors(spark, n, dim, seed)
