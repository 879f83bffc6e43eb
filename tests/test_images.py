"""Digit classifier quality and the caller-model image jobs' shapes and loss formulas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gristmill.functions import pixels
from gristmill.plans import digit_model, images, inference


def test_digit_classifier_accuracy(spark, small_dir):
    rows = digit_model.digit_classifier(spark, small_dir, epochs=3).collect()
    assert rows
    assert sum(r.label == r.prediction for r in rows) / len(rows) >= 0.9


def test_detections_fill_every_slot(spark, tiny_dir):
    dets = inference.detect_objects(spark, tiny_dir)
    per = dets.groupBy("image_id").agg(F.count(F.lit(1)).alias("n"), F.min("slot").alias("lo"),
                                       F.max("slot").alias("hi")).collect()
    assert per and all(r.n == 100 and r.lo == 0 and r.hi == 99 for r in per)
    assert dets.where((F.col("class_id") == -1) & (F.col("score") != -1)).count() == 0
    assert len(per) == images.image_catalog(spark, tiny_dir).count()


def test_every_file_is_catalogued_or_set_aside(spark, tiny_dir, tmp_path):
    catalog = images.image_catalog(spark, tiny_dir, quarantine_dir=str(tmp_path / "q"))
    aside = spark.read.parquet(str(tmp_path / "q"))
    files = spark.read.parquet(f"{tiny_dir}/image_files.parquet").select("image_id")
    both = catalog.select("image_id").union(aside.select("image_id"))
    assert aside.where("reason IS NULL").count() == 0
    assert files.exceptAll(both).count() == both.exceptAll(files).count() == 0


def test_images_are_decoded_once(spark, tiny_dir):
    valid = images.decoded_catalog(spark, tiny_dir).where("decoded.ok").select("image_id", "decoded.pixels")
    assert valid._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_pixels_are_made_for_few_images_at_a_time():
    """Made-up files of one byte, each a picture of one shade."""
    decode = images._decode_udf(lambda data: np.full((2, 3, 1), data[0], np.uint8)).func
    parts = list(decode(iter([pd.Series([bytes([i]) for i in range(70)]), pd.Series([b"x"])])))
    assert max(map(len, parts)) <= images.IMAGES_AT_ONCE and [p[0] for part in parts for p in part["pixels"]] == [*range(70), 120]


def test_adversarial_losses_formula(spark):
    # made-up discriminator logits for the test
    rows = [(2.0, True), (-1.0, True), (0.5, False), (-3.0, False)]
    df = spark.createDataFrame(rows, "logit double, is_real boolean")

    def bce(x, y):
        return max(x, 0) - x * y + math.log1p(math.exp(-abs(x)))

    for smooth, target in ((False, 1.0), (True, 0.9)):
        got = inference.adversarial_losses_from_scores(df, smooth).first()
        d = (bce(2.0, target) + bce(-1.0, target)) / 2 + (bce(0.5, 0) + bce(-3.0, 0)) / 2
        g = (bce(0.5, 1) + bce(-3.0, 1)) / 2
        assert abs(got.d_loss - d) < 1e-12 and abs(got.g_loss - g) < 1e-12


def test_generated_images_are_stored_as_viewable_bytes(spark, tiny_dir, tmp_path):
    out = inference.generate_images(spark, tiny_dir, size=8, path=str(tmp_path / "made")).collect()
    latent = {r.id: r.z for r in images.latent_vectors(spark, tiny_dir).collect()}
    generate = inference.linear_tanh_generator(size=8)()
    assert {r.id for r in out} == set(latent) and spark.read.parquet(str(tmp_path / "made")).count() == len(out)
    for r in out:
        x = generate(np.array([latent[r.id]]))[0].reshape(3, 8, 8).transpose(1, 2, 0)
        seen = np.frombuffer(r.pixels, np.uint8).reshape(r.height, r.width, r.channels)
        assert np.abs(seen - (x + 1) * 127.5).max() <= 1.001


def test_snapshots_hold_one_sample_per_face_and_epoch(spark, tiny_dir, tmp_path, monkeypatch):
    def load(epoch):
        return lambda z: np.repeat(z[:, :1] / (epoch + 2), 3 * 4 * 4, axis=1)

    monkeypatch.setattr(inference, "SAMPLES_A_TASK", 10)
    path = str(tmp_path / "samples")
    last = inference.generated_sample_snapshots(spark, tiny_dir, size=4, path=path, load=load)
    latent = {r.id: r.z[0] for r in images.latent_vectors(spark, tiny_dir).collect()}
    epochs = {r.epoch for r in spark.read.parquet(f"{tiny_dir}/train_log.parquet").select("epoch").distinct().collect()}
    stored = {(r.epoch, r.id): r.pixels for r in spark.read.parquet(path).collect()}
    assert set(stored) == {(e, i) for e in epochs for i in latent} and {r.epoch for r in last.collect()} == {max(epochs)}
    for (e, i), made in stored.items():
        seen = np.frombuffer(made, np.uint8)
        assert len(seen) == 48 and np.abs(seen - (latent[i] / (e + 2) + 1) * 127.5).max() <= 1.001


def test_resize_averages_covered_pixels():
    img = np.random.default_rng(0).integers(0, 256, (6, 9, 3)).astype(np.uint8)
    assert np.allclose(pixels.resize_area(img, 3, 3), img.reshape(3, 2, 3, 3, 3).mean(axis=(1, 3)))
    # Blowing up by whole factors first makes every output pixel an average of whole pixels.
    fine = img.repeat(4, axis=0).repeat(5, axis=1)
    assert np.allclose(pixels.resize_area(img, 4, 5), fine.reshape(4, 6, 5, 9, 3).mean(axis=(1, 3)), atol=1e-3)


def test_images_are_prepared_for_models():
    img = np.zeros((96, 128, 3), np.uint8)
    assert pixels.resize_short(img, 416, 1024).shape == (416, 555, 3)
    assert pixels.resize_short(np.zeros((10, 100, 1), np.uint8), 416, 1024).shape == (102, 1024, 1)
    assert pixels.centre_crop(np.arange(35).reshape(5, 7, 1), 3).ravel().tolist() == [9, 10, 11, 16, 17, 18, 23, 24, 25]
    assert pixels.normalise(np.array([[[0], [255]]], np.uint8), 0.5, 0.25).ravel().tolist() == [-2, 2]
    assert list(pixels.to_bytes([-1, 0, 1, 2, -1, 0], (3, 1, 2))) == [0, 255, 0, 127, 255, 127]


def test_boxes_are_in_original_pixels(spark):
    img = np.zeros((20, 40, 3), np.uint8)
    img[5:10, 10:20] = 255
    df = spark.createDataFrame([(1, 20, 40, 3, bytearray(img.tobytes()))],
                               "image_id long, height int, width int, channels int, pixels binary")
    found = inference.run_detector(df, inference.bright_region_detector, slots=2).orderBy("slot").collect()
    assert [round(v, 3) for v in found[0].box] == [10, 5, 20, 10] and found[1].class_id == -1


def test_bilinear_resizing_reads_between_pixel_centres():
    ramp = np.arange(4, dtype=np.uint8)[None, :, None].repeat(2, 0) * 10
    assert np.allclose(pixels.resize_bilinear(ramp, 2, 8)[0, :, 0], [0, 2.5, 7.5, 12.5, 17.5, 22.5, 27.5, 30])
    assert np.allclose(pixels.resize_bilinear(ramp, 1, 2)[0, :, 0], [5, 25])
    assert pixels.photo_short(np.zeros((96, 127, 3)), 256).shape == (256, 338, 3)
    assert pixels.photo_short(np.zeros((300, 96, 3)), 416, 1024).shape == (1024, 327, 3)


def test_photo_tensors_have_the_models_input_shape(spark, tiny_dir):
    catalog = images.image_catalog(spark, tiny_dir).where("collection IN ('street', 'ball')").select("image_id")
    rows = inference.photo_model_tensors(spark, tiny_dir).collect()
    assert sorted(r.image_id for r in rows) == sorted(r.image_id for r in catalog.collect())
    assert all(r.shape == [3, 224, 224] and len(r.data) == 3 * 224 * 224 for r in rows)


def test_new_faces_resemble_the_training_faces(spark, tiny_dir, tmp_path):
    faces = np.array([r.data for r in images.face_training_tensors(spark, tiny_dir).collect()])
    folder = inference.train_face_generator(spark, tiny_dir, model_dir=str(tmp_path / "faces"))
    made = np.array([r.data for r in inference.face_generator(spark, tiny_dir, n=300, model_dir=folder).orderBy("id").collect()])
    assert made.shape == (300, 3072) and np.abs(made).max() <= 1 and len(np.unique(made, axis=0)) == 300
    assert np.abs(made.mean(0) - faces.mean(0)).mean() < 0.1
    assert 0.5 < made.std(0).mean() / faces.std(0).mean() < 1.5
    rough = lambda x: (np.diff(x.reshape(-1, 3, 32, 32), axis=3) ** 2).mean()
    assert rough(made) < 2 * rough(faces)
    losses = [r.loss for r in spark.read.parquet(f"{folder}/losses").orderBy("pass").collect()]
    assert losses[-1] <= losses[0]
    again = inference.generate_images(spark, tiny_dir, inference.saved_generator(spark, folder), path=str(tmp_path / "made"))
    assert again.count() == len(faces)
