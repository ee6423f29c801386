"""Dimensionality reduction: PCA for vectors and latent semantic analysis for documents."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import is_finite
from winnowry.operators.arrays import Chunk, Record, serialize_array, deserialize_array
from winnowry.operators.blocks import aggregate_blocks, comoments, fold_comoments
from winnowry.operators.joins import lookup
from winnowry.operators.partitioning import fixed_partitioning
from winnowry.operators.subspace import leading_right_vectors
from winnowry.operators.tiles import TiledMatrices, explode_vectors
from winnowry.workspace import checkpoint, materialize

# The term-document matrix is sparse, so it can use larger tiles than a dense matrix.
_TOPIC_PANEL_ROWS = 4096


def principal_components(vectors: DataFrame, dimensions: int, k: int = 10) -> DataFrame:
    """Project each ``vec_id, embedding`` row onto the top ``k`` principal components.

    Returns ``vec_id, component, score, explained_variance``. Only vectors with exactly
    ``dimensions`` values, all finite, are used. Each axis is oriented so that its largest-magnitude
    entry is positive. The vectors are read twice and never shuffled; only the ``k`` axes are
    collected to the driver.
    """
    is_valid = (F.size("embedding") == dimensions) & F.forall("embedding", is_finite)
    valid_df = vectors.filter(is_valid).select("vec_id", "embedding")

    def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return (
            batch["embedding"]
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
            .astype(np.float64)
        )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = (comoments(rows, rows) for rows in map(to_matrix, batches))
        if (first := next(summaries, None)) is not None:
            summary = fold_comoments(chain([first], summaries))
            yield pa.record_batch({"space": [0], "summary": [serialize_array(summary)]})

    def read_summaries(key: Record, records: Iterator[Record]) -> Iterator[np.ndarray]:
        return (deserialize_array(record.summary) for record in records)

    def fit_pca(key: Record, summary: np.ndarray) -> Iterator[Chunk]:
        variances, axes = np.linalg.eigh(summary[:-1, :-1] / summary[-1, -1])
        axes = axes.T[::-1][:k]
        axes = axes * np.sign(
            np.take_along_axis(axes, np.abs(axes).argmax(1, keepdims=True), 1)
        )
        yield {
            "variance": variances[::-1][:k].clip(0),
            "axis": axes,
            "center": axes @ summary[-1, :-1],
        }

    schema = "variance double, axis array<double>, center double"
    partials = valid_df.select("embedding").mapInArrow(
        summarize, "space bigint, summary binary"
    )
    model = aggregate_blocks(
        partials, ["space"], read_summaries, fold_comoments, fit_pca, schema
    )
    variances, axes, centers = (
        np.array(field.to_pylist()) for field in model.toArrow().columns
    )

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, axis = np.indices((len(batch), len(axes)), np.int32).reshape(2, -1)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"].take(row).cast(pa.int64()),
                    "component": axis + 1,
                    "score": (to_matrix(batch) @ axes.T - centers).ravel(),
                    "explained_variance": variances[axis],
                }
            )

    schema = "vec_id bigint, component int, score double, explained_variance double"
    return valid_df.mapInArrow(project_batches, schema)


def _ratio_or_zero(numerator: Column | str, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def latent_topics(
    scores: DataFrame, k: int = 10, tolerance: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """Run latent semantic analysis on `document_tfidf` scores, L2-normalized per document.

    Returns document coordinates (``doc_id, component, sigma, coordinate``) and term weights
    (``component, term, weight``). Both documents and terms stay distributed throughout.
    """
    l2_norm = F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("length")
    with fixed_partitioning(scores.sparkSession):
        scores = materialize(scores)
        norms = scores.groupBy("doc_id").agg(l2_norm, F.count("*").alias("n_terms"))
        cells = materialize(
            lookup(scores, norms, ["doc_id"], weight=F.col("n_terms")).select(
                F.lit(0).cast("long").alias("matrix_id"),
                F.xxhash64("term").alias("i"),
                F.col("doc_id").alias("j"),
                _ratio_or_zero(F.col("score"), F.col("length")).alias("v"),
            )
        )
        n_components = min(k, *cells.agg(*map(F.count_distinct, "ij")).first())
    matrix = TiledMatrices(cells, _TOPIC_PANEL_ROWS)
    # A singular value has half the relative error of its square, so double the tolerance.
    spectra, document_axes = leading_right_vectors(matrix, k, 2 * tolerance)
    sigmas = F.lit([sigma for row in spectra.collect() for sigma in row.sigmas])
    sigma = sigmas.cast("array<double>")[F.col("place")]
    with fixed_partitioning(scores.sparkSession):
        term_axes = checkpoint(matrix.multiply(document_axes, "j"))
        coordinates = checkpoint(matrix.multiply(term_axes, "i"))

    entries = F.posexplode(F.slice("weights", 1, n_components)).alias("place", "scaled")
    component = (F.col("place") + 1).alias("component")
    unscaled = _ratio_or_zero("scaled", sigma)
    vocabulary = scores.select(F.xxhash64("term").alias("i"), "term").distinct()
    return (
        explode_vectors(coordinates, "doc_id")
        .select("doc_id", entries)
        .select(
            "doc_id", component, sigma.alias("sigma"), unscaled.alias("coordinate")
        ),
        explode_vectors(term_axes, "i")
        .join(vocabulary, "i")
        .select("term", entries)
        .select(component, "term", unscaled.alias("weight")),
    )
