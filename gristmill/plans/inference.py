"""Running a caller's model over image tables: detection, classification, generation and GAN losses.

Callers pass ``load``: a function that builds a predictor once per Python
worker. A detector takes a list of channel-last images, a classifier a 4-D array
of normalised channel-first ones, a generator a 2-D array of latent vectors, and
each returns one result per row. Images are prepared and scored a few at a time
within the Arrow batches of a partition, so memory stays bounded, the model is
loaded once per worker, and no image travels through the driver.

Each job also ships a small deterministic stand-in model so it runs without
weights; the stand-ins are simple image statistics, not trained networks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, FloatType

from gristmill.functions import pixels as image_ops
from gristmill.functions.arrays import softmax_at
from gristmill.operators.directions import main_directions
from gristmill.plans.images import IMAGES_AT_ONCE, decoded_catalog, face_training_tensors, latent_vectors
from gristmill.session import scratch_path, ship_package
from gristmill.sources.stored import read_snapshot
from gristmill.sources.tables import read_table

SLOTS = 100
SAMPLES_A_TASK = 4096
# Channel means and deviations that classifiers trained on natural photos expect.
PHOTO_MEAN, PHOTO_STD = (0.485, 0.456, 0.406), (0.229, 0.224, 0.225)
DETECTION_SCHEMA = "image_id long, slot int, class_id int, score float, box array<float>"


# ---------------------------------------------------------------- stand-in models


def bright_region_detector(class_id: int = 32) -> Callable[[list[np.ndarray]], list[tuple]]:
    """Stand-in detector: one box around pixels brighter than mean + 2 deviations of the grey image.

    Score is the share of the box that is bright. Returns (class_ids, scores, boxes) per image.
    """
    def detect(images: list[np.ndarray]) -> list[tuple]:
        out = []
        for img in images:
            grey = img.astype(np.float32).mean(axis=2)
            mask = grey > grey.mean() + 2 * grey.std()
            if not mask.any():
                out.append(([], [], []))
                continue
            ys, xs = np.nonzero(mask)
            x0, y0, x1, y1 = float(xs.min()), float(ys.min()), float(xs.max() + 1), float(ys.max() + 1)
            score = float(mask.sum()) / ((x1 - x0) * (y1 - y0))
            out.append(([class_id], [score], [[x0, y0, x1, y1]]))
        return out
    return detect


def colour_linear_classifier(classes: int = 1000, seed: int = 7) -> Callable[[np.ndarray], np.ndarray]:
    """Stand-in classifier: logits are a fixed seeded linear map of the mean of each channel."""
    w = np.random.default_rng(seed).normal(size=(3, classes)).astype(np.float32)

    def classify(images: np.ndarray) -> np.ndarray:
        return images.mean(axis=(2, 3)) @ w
    return classify


def linear_tanh_generator(dim: int = 100, size: int = 32, seed: int = 11) -> Callable[[], Callable]:
    """Stand-in generator for ``predict_batch_udf``: tanh of a fixed seeded linear map, channel-first 3 x size x size."""
    def make():
        w = (np.random.default_rng(seed).normal(size=(dim, 3 * size * size)) / np.sqrt(dim)).astype(np.float32)

        def generate(z: np.ndarray) -> np.ndarray:
            return np.tanh(np.asarray(z, dtype=np.float32) @ w)
        return generate
    return make


def mean_logit_discriminator(scale: float = 4.0) -> Callable[[np.ndarray], np.ndarray]:
    """Stand-in discriminator: logit proportional to the mean of a tensor in [-1, 1]."""
    def score(x: np.ndarray) -> np.ndarray:
        return scale * np.asarray(x, dtype=np.float32).mean(axis=1)
    return score


# ---------------------------------------------------------------- detection


def _images(spark: SparkSession, data_dir: str, collections: list[str] | None) -> DataFrame:
    cat = decoded_catalog(spark, data_dir, collections).where("decoded.ok")
    return cat.select("image_id", "collection", "decoded.height", "decoded.width", "decoded.channels",
                      "decoded.pixels")


def _few_at_once(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Some rows at a time, with their images as channel-last arrays."""
    for pdf in batches:
        for at in range(0, len(pdf), IMAGES_AT_ONCE):
            part = pdf.iloc[at:at + IMAGES_AT_ONCE]
            yield part, [np.frombuffer(b, dtype=np.uint8).reshape(int(h), int(w), int(c)) for b, h, w, c in
                         zip(part["pixels"], part["height"], part["width"], part["channels"])]


def run_detector(images: DataFrame, load: Callable[[], Callable], slots: int = SLOTS, short: int = 416,
                 longest: int = 1024) -> DataFrame:
    """The detections table: ``slots`` rows per image, best score first, unused slots -1.

    The detector sees images whose short side has ``short`` pixels, or fewer where
    the long side would exceed ``longest``. Boxes are in pixels of the original image.
    """
    ship_package()

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detect = load()
        for pdf, originals in _few_at_once(batches):
            prepared = [image_ops.resize_short(img, short, longest) for img in originals]
            results = detect(prepared)
            rows = {"image_id": [], "slot": [], "class_id": [], "score": [], "box": []}
            for image_id, img, seen, (cls, scores, boxes) in zip(pdf["image_id"], originals, prepared, results):
                down, across = img.shape[0] / seen.shape[0], img.shape[1] / seen.shape[1]
                order = np.argsort(-np.asarray(scores, dtype=np.float64), kind="stable")[:slots]
                for slot in range(slots):
                    rows["image_id"].append(int(image_id))
                    rows["slot"].append(slot)
                    if slot < len(order):
                        j = order[slot]
                        rows["class_id"].append(int(cls[j]))
                        rows["score"].append(float(scores[j]))
                        rows["box"].append([float(v) * s for v, s in zip(boxes[j], (across, down, across, down))])
                    else:
                        rows["class_id"].append(-1)
                        rows["score"].append(-1.0)
                        rows["box"].append([-1.0] * 4)
            yield pd.DataFrame(rows)

    return images.mapInPandas(per_partition, DETECTION_SCHEMA)


def detect_objects(spark: SparkSession, data_dir: str, load: Callable[[], Callable] | None = None,
                   collections: list[str] | None = None, slots: int = SLOTS) -> DataFrame:
    """Detections of every decoded image, or of those in ``collections``, with the detector's class names."""
    load = load or bright_region_detector
    dets = run_detector(_images(spark, data_dir, collections), load, slots)
    names = read_table(spark, data_dir, "detector_classes").select("class_id", F.col("name").alias("class_name"))
    return dets.join(names, "class_id", "left").select(
        "image_id", "slot", "class_id", "class_name", "score", "box")


# ---------------------------------------------------------------- input tensors


def photo_model_tensors(spark: SparkSession, data_dir: str, short: int = 256, crop: int | None = 224,
                        longest: int | None = None) -> DataFrame:
    """The normalised channel-first tensor of every street and ball photo, as pretrained models expect it.

    Photos are interpolated to a short side of ``short`` pixels and cut to their middle ``crop`` x ``crop``. For a
    detector use ``short=416, longest=1024, crop=None``: the whole photo, with a bound on its long side.
    """
    ship_package()

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf, originals in _few_at_once(batches):
            seen = [image_ops.photo_short(image_ops.to_colour(img), short, longest) for img in originals]
            seen = [image_ops.centre_crop(img, crop) if crop else img for img in seen]
            ready = [image_ops.normalise(img, PHOTO_MEAN, PHOTO_STD) for img in seen]
            yield pd.DataFrame({"image_id": pdf["image_id"].astype("int64"), "shape": [list(x.shape) for x in ready],
                                "data": [x.ravel() for x in ready]})

    return _images(spark, data_dir, ["street", "ball"]).mapInPandas(
        per_partition, "image_id long, shape array<int>, data array<float>")


# ---------------------------------------------------------------- classification


TENNIS_BALL = 852


def classify_images(spark: SparkSession, data_dir: str, load: Callable[[], Callable] | None = None,
                    index: int = TENNIS_BALL, short: int = 256, crop: int = 224) -> DataFrame:
    """Per street and ball photo: the classifier's soft-max confidence for class ``index``, rounded to 2 places.

    The classifier sees the middle ``crop`` x ``crop`` pixels of the photo at a short side of ``short``.
    """
    ship_package()
    load = load or colour_linear_classifier
    images = _images(spark, data_dir, ["street", "ball"])

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classify = load()
        for pdf, originals in _few_at_once(batches):
            prepared = [image_ops.centre_crop(image_ops.resize_short(image_ops.to_colour(img), short), crop)
                        for img in originals]
            ready = np.stack([image_ops.normalise(img, PHOTO_MEAN, PHOTO_STD) for img in prepared])
            logits = np.asarray(classify(ready), dtype=np.float32)
            yield pd.DataFrame({"image_id": pdf["image_id"].astype("int64"),
                                "collection": pdf["collection"], "logits": list(logits)})

    scored = images.mapInPandas(per_partition, "image_id long, collection string, logits array<float>")
    return scored.select("image_id", "collection", F.round(softmax_at("logits", index), 2).alias("confidence"))


# ---------------------------------------------------------------- generation


def to_pixels(x, shape: tuple[int, int, int], gain: float = 127.5, offset: float = 127.5) -> F.Column:
    """Channel-first floats of ``shape`` as viewable channel-last bytes; the defaults map [-1, 1] to 0 to 255."""
    ship_package()

    @F.pandas_udf(BinaryType())
    def pixels(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for tensors in batches:
            for at in range(0, len(tensors), IMAGES_AT_ONCE):
                yield tensors[at:at + IMAGES_AT_ONCE].map(lambda t: image_ops.to_bytes(t, shape, gain, offset))

    return pixels(x)


def generated_tensors(spark: SparkSession, data_dir: str, make_generator: Callable[[], Callable] | None = None,
                      dim: int = 100, size: int = 32, seed: int = 42, batch_size: int = 256) -> DataFrame:
    """(id, x): the generator's channel-first output for one latent vector per face image."""
    gen = predict_batch_udf(make_generator or linear_tanh_generator(dim, size), return_type=ArrayType(FloatType()),
                            batch_size=batch_size, input_tensor_shapes=[[dim]])
    z = latent_vectors(spark, data_dir, dim=dim, seed=seed)
    return z.select("id", gen("z").alias("x"))


def generate_images(spark: SparkSession, data_dir: str, make_generator: Callable[[], Callable] | None = None,
                    dim: int = 100, size: int = 32, seed: int = 42, path: str | None = None) -> DataFrame:
    """One generated image per latent vector: ``id``, ``height``, ``width``, ``channels`` and channel-last ``pixels``.

    The images are stored as Parquet in the new folder ``path``, by default one in the checkpoint area.
    """
    path = path or scratch_path(spark, "generated-images")
    made = generated_tensors(spark, data_dir, make_generator, dim, size, seed)
    made.select("id", F.lit(size).alias("height"), F.lit(size).alias("width"), F.lit(3).alias("channels"),
                to_pixels("x", (3, size, size)).alias("pixels")).write.parquet(path)
    return spark.read.parquet(path)


def train_face_generator(spark: SparkSession, data_dir: str, dim: int = 100, size: int = 32, seed: int = 42,
                         model_dir: str | None = None) -> str | None:
    """Learn how the training faces vary and save it as a generator; its folder, or none without different faces.

    A face is the mean face plus the main directions of variation, one for each latent value. Under ``model_dir``, by
    default a new folder in the checkpoint area, ``generator`` holds both and ``losses`` what each pass left unexplained.
    """
    found = main_directions(face_training_tensors(spark, data_dir, size), "data", dim, seed=seed)
    if found is None:
        return None
    mean, directions, losses = found
    folder = model_dir or scratch_path(spark, "face-generator")
    rows = [(-1, mean.tolist()), *enumerate((directions * math.sqrt(3)).tolist())]  # a latent value deviates by 1 / sqrt(3)
    spark.createDataFrame(rows, "latent int, weights array<double>").write.mode("overwrite").parquet(f"{folder}/generator")
    spark.createDataFrame(list(enumerate(losses)), "pass int, loss double").write.mode("overwrite").parquet(
        f"{folder}/losses")
    return folder


def saved_generator(spark: SparkSession, model_dir: str) -> Callable[[], Callable]:
    """A saved generator in the form that ``generate_images`` takes."""
    rows = spark.read.parquet(f"{model_dir}/generator").orderBy("latent").collect()
    mean, *directions = (np.array(r["weights"], np.float32) for r in rows)

    def make() -> Callable[[np.ndarray], np.ndarray]:
        return lambda z: np.clip(mean + np.asarray(z, np.float32)[:, :len(directions)] @ np.stack(directions), -1, 1)

    return make


def face_generator(spark: SparkSession, data_dir: str, n: int = 1000, dim: int = 100, seed: int = 42,
                   model_dir: str | None = None) -> DataFrame:
    """``n`` new faces from a generator trained on all face images, or from the one saved under ``model_dir``."""
    folder = model_dir or train_face_generator(spark, data_dir, dim, seed=seed)
    if folder is None:
        return spark.createDataFrame([], "id long, data array<float>")
    make = predict_batch_udf(saved_generator(spark, folder), return_type=ArrayType(FloatType()), batch_size=256,
                             input_tensor_shapes=[[dim]])
    latent = latent_vectors(spark, data_dir, n, dim, seed)
    return latent.select("id", make("z").alias("data"))


def generated_sample_snapshots(spark: SparkSession, data_dir: str, epoch: int = -1, samples: int | None = None,
                               dim: int = 100, size: int = 32, path: str | None = None,
                               load: Callable[[int], Callable] | None = None) -> DataFrame:
    """Store generated samples for every epoch logged by the generator runs, then read one back.

    ``load`` builds the generator as it was after a given epoch; the stand-in is
    re-seeded per epoch. The same latent vectors are used every epoch, one per
    face image unless ``samples`` is given, so epochs show how the generator
    changes. Epochs are those of runs logging adversarial losses, or of the whole
    log when none does. ``epoch=-1`` reads the latest stored epoch.

    The samples are stored as Parquet in the new folder ``path``, by default one in the checkpoint area.
    """
    load = load or (lambda e: linear_tanh_generator(dim, size, seed=1000 + e)())
    log = read_table(spark, data_dir, "train_log")
    gan = log.where(F.col("series").isin("d_loss", "g_loss"))
    epochs = sorted(r[0] for r in gan.select("epoch").distinct().collect()) or \
        sorted(r[0] for r in log.select("epoch").distinct().collect())
    fixed = latent_vectors(spark, data_dir, n=samples, dim=dim, seed=42)
    total = fixed.count() * len(epochs)
    if not total:
        return spark.createDataFrame([], "id long, pixels binary, epoch int")
    ship_package()

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded, generate = None, None
        for pdf in batches:
            for e, rows in pdf.groupby("epoch"):
                if e != loaded:
                    loaded, generate = e, load(int(e))
                for at in range(0, len(rows), IMAGES_AT_ONCE):
                    part = rows.iloc[at:at + IMAGES_AT_ONCE]
                    x = np.asarray(generate(np.stack(part["z"].to_numpy())), dtype=np.float32)
                    yield pd.DataFrame({"id": part["id"].to_numpy(), "x": list(x.reshape(len(part), -1)),
                                        "epoch": int(e)})

    # In order of epochs, a task loads few generators, each of them once.
    every = fixed.crossJoin(F.broadcast(spark.createDataFrame([(int(e),) for e in epochs], "epoch int")))
    made = (every.repartitionByRange(math.ceil(total / SAMPLES_A_TASK), "epoch", "id")
            .sortWithinPartitions("epoch", "id")
            .mapInPandas(per_partition, "id long, x array<float>, epoch int"))
    root = path or scratch_path(spark, "generated-samples")
    made.select("id", to_pixels("x", (3, size, size)).alias("pixels"), "epoch").write.partitionBy("epoch").parquet(root)
    return read_snapshot(spark, root, epoch)


# ---------------------------------------------------------------- adversarial losses


def bce_with_logits(x, y) -> F.Column:
    """Binary cross-entropy of a logit against a target, in the overflow-safe form."""
    x = F.col(x) if isinstance(x, str) else x
    return F.greatest(x, F.lit(0.0)) - x * y + F.log1p(F.exp(-F.abs(x)))


def adversarial_losses_from_scores(scored: DataFrame, smooth: bool = False) -> DataFrame:
    """Discriminator and generator losses from rows (logit, is_real).

    d_loss = mean over real of BCE(logit, 0.9 if smoothed else 1) + mean over fake of BCE(logit, 0);
    g_loss = mean over fake of BCE(logit, 1).
    """
    real_target = 0.9 if smooth else 1.0
    real = F.col("is_real")
    return scored.agg(
        (F.avg(F.when(real, bce_with_logits("logit", F.lit(real_target))))
         + F.avg(F.when(~real, bce_with_logits("logit", F.lit(0.0))))).alias("d_loss"),
        F.avg(F.when(~real, bce_with_logits("logit", F.lit(1.0)))).alias("g_loss"),
        F.count_if(real).alias("real_rows"), F.count_if(~real).alias("fake_rows"))


def adversarial_losses(spark: SparkSession, data_dir: str, smooth: bool = False,
                       discriminator: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """GAN losses with real face tensors and generated images scored by one discriminator."""
    score = discriminator or mean_logit_discriminator()

    @F.pandas_udf("double")
    def logit(x: pd.Series) -> pd.Series:
        return pd.Series(score(np.stack(x.to_numpy())).astype(np.float64))

    real = face_training_tensors(spark, data_dir).select(F.col("data").alias("x"), F.lit(True).alias("is_real"))
    fake = generated_tensors(spark, data_dir).select("x", F.lit(False).alias("is_real"))
    scored = real.unionByName(fake).select(logit("x").alias("logit"), "is_real")
    return adversarial_losses_from_scores(scored, smooth)
