"""Compute the leading singular vectors of a tall distributed row matrix."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from panelforge.sources.scratch import materialize

# A Gram matrix of this width takes 32 MB.
MAX_GRAM_WIDTH = 2048

_MIN_VARIANCE_RATIO = 1e-12
_SIGN_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Component:
    """A unit vector and the fraction of the matrix's total sum of squares that it explains."""

    direction: np.ndarray
    variance_share: float


def principal_components(
    df: DataFrame, width: int, k: int, max_gram_width: int = MAX_GRAM_WIDTH
) -> list[Component]:
    """Return up to ``k`` components of a ``vector`` column of length ``width``, largest first.

    Scales to any number of rows. The Gram matrix is computed by a single-pass tree aggregation;
    if it would not fit in memory, Spark's iterative SVD is used instead. Negligible components
    are dropped, and signs are normalised so that the largest-magnitude entry is positive.
    """
    if width == 0:
        return []
    if width <= max_gram_width:
        gram = _to_row_matrix(df, width).computeGramianMatrix().toArray()
        sum_squares = np.trace(gram)
        if not 0 < sum_squares < np.inf:
            return []
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
    else:
        df = materialize(df.select("vector"), "matrix")
        sum_squares = (
            df.select(explode("vector")).agg(expr("nvl(sum(col * col), 0)")).first()[0]
        )
        if not 0 < sum_squares < np.inf:
            return []
        svd = _to_row_matrix(df, width).computeSVD(min(k, width))
        eigenvalues, eigenvectors = svd.s.toArray() ** 2, svd.V.toArray()
    return [
        Component(
            _normalize_sign(eigenvectors[:, i]), float(eigenvalues[i] / sum_squares)
        )
        for i in np.argsort(-eigenvalues)[:k]
        if eigenvalues[i] / sum_squares >= _MIN_VARIANCE_RATIO
    ]


def _to_row_matrix(df: DataFrame, width: int) -> RowMatrix:
    vectors_df = df.select(array_to_vector("vector").alias("vector"))
    return RowMatrix(MLUtils.convertVectorColumnsFromML(vectors_df), numCols=width)


def _normalize_sign(direction: np.ndarray) -> np.ndarray:
    """Orient the vector so its largest-magnitude entry is positive, using the first on ties."""
    magnitudes = np.abs(direction)
    max_index = np.argmax(magnitudes >= magnitudes.max() - _SIGN_TIE_TOLERANCE)
    return direction * np.sign(direction[max_index])
