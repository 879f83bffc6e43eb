"""Text-model stages: a saveable cleaning stage and batch predictors over encoded ids.

``ReviewCleaner`` keeps the cleaning settings (stop words, width) inside a
``PipelineModel``, so the saved pipeline cleans scoring input exactly as it
cleaned training input.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import predict_batch_udf
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gristmill.functions.text import clean_tokens, english_stop_words


class ReviewCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Markup removal, word tokens, stop words, stemming; keeps the first ``width`` tokens."""

    width = Param(Params._dummy(), "width", "tokens kept per document", typeConverter=TypeConverters.toInt)
    stopWords = Param(Params._dummy(), "stopWords", "words dropped before stemming",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "tokens", width: int = 500,
                 stopWords: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="tokens", width=500, stopWords=english_stop_words())
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tokens = clean_tokens(F.coalesce(F.col(self.getInputCol()), F.lit("")), self.getOrDefault(self.stopWords))
        return dataset.withColumn(self.getOutputCol(), F.slice(tokens, 1, self.getOrDefault(self.width)))


def linear_id_predictor(weights: np.ndarray, intercept: float, first_id: int = 2) -> Callable[[], Callable]:
    """A ``make_predict_fn`` for a logistic model over token counts, fed fixed-width id arrays.

    Ids below ``first_id`` (padding, unknown) carry no weight. Summing the weight
    of every id equals the dot product of the count vector with the weights.
    """
    w = np.concatenate([np.zeros(first_id), np.asarray(weights, dtype=np.float64)])

    def make():
        def predict(ids: np.ndarray) -> np.ndarray:
            ids = np.asarray(ids, dtype=np.int64)
            z = w[ids].sum(axis=1) + intercept
            return 1.0 / (1.0 + np.exp(-z))
        return predict

    return make


def score_batches(make_predict_fn: Callable[[], Callable], column, width: int, batch_size: int = 512) -> Column:
    """Score a fixed-width array column in chunks of ``batch_size`` rows with a caller's predictor.

    The predictor is built once per Python worker and reused for every chunk.
    """
    udf = predict_batch_udf(make_predict_fn, return_type=DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[width]])
    return udf(column if isinstance(column, Column) else F.col(column))
