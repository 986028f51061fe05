"""Iterative quantization (ITQ) of vectors into binary codes for multi-index Hamming search.

Gong and Lazebnik, "Iterative Quantization" (2011): center the vectors, apply PCA, and learn the
rotation that minimizes the quantization error, which also balances the bits. Norouzi, Punjani and
Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012): split the code into
substrings with one hash table each; nearby codes match exactly on at least one substring.
"""

from dataclasses import dataclass

import numpy as np

MAX_TABLES = 96

_MAX_COMPONENTS = 128
_MAX_SUBSTRING_BITS = 32
_VECTORS_PER_BUCKET = 32
_ITERATIONS = 30
_CALIBRATION_PAIRS = 10_000


@dataclass(frozen=True)
class BinaryEncoder:
    """ITQ encoder with one ``projection`` column per bit and a candidate Hamming ``radius``."""

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of integers, one packed substring per hash table."""
        bits = ((unit_vectors - self.centre) @ self.projection > 0).reshape(
            len(unit_vectors), self.tables, -1
        )
        return (bits << np.arange(bits.shape[2], dtype=np.uint32)).sum(
            axis=2, dtype="<u4"
        )

    def decode(self, sketches: bytes) -> np.ndarray:
        return np.frombuffer(sketches, "<u4").reshape(-1, self.tables, 1)

    def is_likely(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count(left ^ right).sum(axis=(2, 3), dtype=np.uint16)
            <= self.radius
        )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, first scaling by a power of two to avoid overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit the ITQ rotation by alternating binarization and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-9 * rotation
        )
        rotation = u @ vt
    return rotation


def fit_encoder(
    sample: np.ndarray, num_vectors: int, threshold: float, recall: float
) -> BinaryEncoder:
    """Fit an encoder on a ``sample`` drawn from a dataset of ``num_vectors`` unit vectors.

    Substring length grows with the dataset to keep buckets small. Hash tables are added, using as
    many independently fitted rotations as needed, until ``recall`` is reached on calibration pairs
    with cosine similarity ``threshold``. If ``MAX_TABLES`` is not enough, substrings are shortened.
    """
    rng = np.random.default_rng(0)
    mean = sample.mean(axis=0)
    _, components = np.linalg.eigh((sample - mean).T @ (sample - mean))
    components = components[:, -_MAX_COMPONENTS:]
    projected = (sample - mean) @ components
    left, right = (
        (vectors - mean) @ components
        for vectors in _generate_calibration_pairs(sample, threshold, rng)
    )
    rotations = []
    bit_diffs = np.zeros((_CALIBRATION_PAIRS, 0), bool)
    max_bits = min(
        max((num_vectors // _VECTORS_PER_BUCKET).bit_length(), 1), _MAX_SUBSTRING_BITS
    )
    for substring_bits in range(max_bits, 0, -1):
        has_collision = np.zeros(_CALIBRATION_PAIRS, bool)
        for code_bits in range(
            substring_bits, substring_bits * MAX_TABLES + 1, substring_bits
        ):
            while bit_diffs.shape[1] < code_bits:
                rotations.append(rotation := fit_rotation(projected, rng))
                bit_diffs = np.hstack(
                    [bit_diffs, (left @ rotation > 0) != (right @ rotation > 0)]
                )
            has_collision |= ~bit_diffs[:, code_bits - substring_bits : code_bits].any(
                axis=1
            )
            if has_collision.mean() >= recall:
                radius = int(bit_diffs[:, :code_bits].sum(axis=1).max())
                projection = components @ np.hstack(rotations)[:, :code_bits]
                return BinaryEncoder(
                    mean, projection, code_bits // substring_bits, radius
                )
    # No bit separates these vectors reliably, so fall back to a single bucket.
    return BinaryEncoder(mean, np.zeros((len(mean), 1)), 1, 0)


def _generate_calibration_pairs(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build pairs with similarity ``cosine`` by rotating sampled vectors toward other samples."""
    anchors, targets = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, _CALIBRATION_PAIRS))
    ]
    targets = targets + 1e-6 * rng.standard_normal(targets.shape)
    orthogonal = targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
