"""Whitening of vectors from the exact characteristic polynomial of their scatter.

Components become integers, so the scatter matrix of all vectors is known exactly.
Its characteristic polynomial is worked out modulo many primes, each by reduction
to Hessenberg form in a Spark task, and put together by the Chinese remainder
theorem.  As all of its roots are real, the sign changes of the shifted polynomial
tell how many roots lie above any number; bisection isolates the largest ones to
many digits.  Inverse iteration with such a root gives the direction belonging to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal, localcontext
from math import comb, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulametrics.llm.storage import saved, share_library

COMPONENTS = 8
SCALE = 1024
#: Components of this size and above fit no 64-bit integer once scaled.
TOO_LARGE = 2.0 ** 62 / SCALE
#: Exact sums travel in parts of 32 bits.
LIMBS, LIMB = 6, 32
ROOT_BITS, DIGITS = 160, 60

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and integer vectors of ``batch``, for each length."""
    vectors = batch["embedding"]
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = np.floor(pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows, values[starts[rows][:, None] + np.arange(size)]


def scatter(values: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns of whole numbers, as exact Python integers."""
    size = values.shape[1]
    total, highest = np.zeros((size, size), object), int(np.abs(values).max(initial=1)) or 1
    step = (1 << 53) // highest ** 2  # so many products add up exactly in double precision
    if not step:
        whole = np.frompyfunc(int, 1, 1)(values)
        return whole.T @ whole
    for i in range(0, len(values), step):
        part = values[i:i + step]
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, values in _matrices(batch):
            moments = scatter(np.column_stack([np.ones(len(values)), values]))
            totals[values.shape[1]] = totals.get(values.shape[1], 0) + moments
    for size, total in totals.items():
        sums = total[np.triu_indices(size + 1)].tolist()
        # The last part keeps the sign.
        limbs = [v >> LIMB * i if i == LIMBS - 1 else v >> LIMB * i & (1 << LIMB) - 1 for v in sums for i in range(LIMBS)]
        yield pa.RecordBatch.from_arrays([pa.array([size] * len(limbs), pa.int32()), pa.array(range(len(limbs)), pa.int32()),
                                          pa.array(limbs, pa.int64())], ["size", "place", "part"])


def moments(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors of the most frequent length, their sums, and n times the sums of products less the product of sums.

    The result is as large as a vector squared, whatever the number of vectors.
    """
    parts = (vectors.select("embedding").mapInArrow(_moments, "size int, place int, part long")
             .groupBy("size", "place").agg(F.sum("part").alias("part")).toArrow().to_pylist())
    sums: dict[int, dict[int, int]] = {}
    for p in parts:
        place, i = divmod(p["place"], LIMBS)
        own = sums.setdefault(p["size"], {})
        own[place] = own.get(place, 0) + (p["part"] << LIMB * i)
    if not sums:
        return 0, [], np.zeros((0, 0), object)
    size = max(sums, key=lambda s: (sums[s][0], s))
    full = np.zeros((size + 1, size + 1), object)
    for place, (i, j) in enumerate(zip(*np.triu_indices(size + 1))):
        full[i, j] = full[j, i] = sums[size][place]
    n, total = full[0, 0], full[0, 1:]
    return n, total.tolist(), n * full[1:, 1:] - np.outer(total, total)


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime below 2^31, the constant first."""
    h, size = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if len(below):
            swap = [k + 1, k + 1 + below[0]]
            h[swap] = h[swap[::-1]]
            h[:, swap] = h[:, swap[::-1]]
            factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
            h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1]) % prime
            h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(size):
        factors, path = [int(h[k, k])], 1
        for i in range(k - 1, -1, -1):
            path = path * int(h[i + 1, i]) % prime
            factors.append(int(h[i, k]) * path % prime)
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (np.array(factors)[:, None] * leading[k::-1] % prime).sum(axis=0)) % prime
    return leading[size].tolist()


def _primes(above: int) -> list[int]:
    """Primes below 2^31, the largest first, with a product greater than ``above``."""
    small = np.arange(3, isqrt(1 << 31) + 1, 2)
    small = small[[bool(np.all(n % small[:(isqrt(n) - 1) // 2] != 0)) for n in small.tolist()]]
    found, product, n = [], 1, (1 << 31) - 1
    while product <= above:
        if np.all(n % small != 0):
            found.append(n)
            product *= n
        n -= 2
    return found


def _residues(matrix: np.ndarray, primes: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, primes[i]) for i in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.list_(pa.int64()))], ["id", "polynomial"])
    return residues


def symmetric_sums(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Elementary symmetric functions of the eigenvalues of ``matrix``, which has none below 0.

    Up to signs they are the coefficients of its characteristic polynomial, the highest power first.
    """
    size = len(matrix)
    mean = int(np.trace(matrix)) // size + 1
    primes = _primes(max(comb(size, k) * mean ** k for k in range(size + 1)))  # by Maclaurin's inequality
    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.range(0, len(primes), 1, tasks).mapInArrow(_residues(matrix, primes), "id long, polynomial array<long>").collect()
    values, product = [0] * (size + 1), 1
    for row in rows:
        prime = primes[row["id"]]
        inverse = pow(product, -1, prime)
        for k, coefficient in enumerate(reversed(row["polynomial"])):
            values[k] += product * (((-1) ** k * coefficient - values[k]) * inverse % prime)
        product *= prime
    return values


def largest_roots(sums: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest roots above 0, repeated ones as often as they occur.

    ``sums`` are elementary symmetric functions of the roots, all of which are real and none below 0.
    """
    shift = max(0, ROOT_BITS - sums[1].bit_length())
    polynomial = [(-1) ** k * v << shift * k for k, v in enumerate(sums)]

    def above(x: int) -> int:
        """Roots above ``x``: the sign changes of the polynomial moved there."""
        moved = polynomial.copy()
        for end in range(len(moved), 1, -1):
            for i in range(1, end):
                moved[i] += moved[i - 1] * x
        signs = [v > 0 for v in moved if v]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(x: int) -> int:
        total = 0
        for coefficient in polynomial:
            total = total * x + coefficient
        return total

    found: list[int] = []
    top = sums[1] << shift
    ahead = [(0, top, above(0), 0)]  # the roots in each range, the highest range last
    while ahead and len(found) < count:
        low, high, over_low, over_high = ahead.pop()
        if over_low - over_high == 1:
            at_high = value(high)
            while high - low > 1 and at_high:
                middle = (low + high) // 2
                at_middle = value(middle)
                if at_middle == 0 or (at_middle > 0) == (at_high > 0):
                    high, at_high = middle, at_middle
                else:
                    low = middle
        if high - low == 1 or over_low - over_high == 1:
            found += [high] * (over_low - over_high)
        elif over_low > over_high:
            middle = (low + high) // 2
            over = above(middle)
            ahead += [(low, middle, over_low, over), (middle, high, over, over_high)]
    with localcontext(prec=DIGITS):
        return [Decimal(r) / (1 << shift) for r in found[:count]]


def directions(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """A unit vector for each of ``roots`` that ``matrix`` only stretches by it, as rows; those of equal roots are orthogonal."""
    size, found = len(matrix), []
    with localcontext(prec=DIGITS):
        exact = np.frompyfunc(Decimal, 1, 1)(matrix)
        for at, root in enumerate(roots):
            lu, order = exact - root * np.identity(size, int), list(range(size))
            for k in range(size):
                best = max(range(k, size), key=lambda i: abs(lu[i, k]))
                lu[[k, best]] = lu[[best, k]]
                order[k], order[best] = order[best], order[k]
                lu[k, k] = lu[k, k] or root.scaleb(-DIGITS)
                lu[k + 1:, k] /= lu[k, k]
                lu[k + 1:, k + 1:] -= np.outer(lu[k + 1:, k], lu[k, k + 1:])
            vector = np.array([Decimal((i * i * 31 + at * 17) % 101 + 1) for i in range(size)], object)
            for _ in range(3):
                vector = vector[order]
                for k in range(size):
                    vector[k] -= lu[k, :k] @ vector[:k]
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - lu[k, k + 1:] @ vector[k + 1:]) / lu[k, k]
                for other, theirs in zip(found, roots):
                    if theirs == root:
                        vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, np.float64).reshape(len(found), size)


def _squares(centred: np.ndarray, exact: Callable[[], np.ndarray]) -> list[int | None]:
    """Sums of squares of each row, None from 2^63 on; ``exact`` gives the rows modulo 2^64."""
    about = (centred ** 2).sum(axis=1)
    wrapped = exact()
    return [s if a < 2.0 ** 63 * (1 - 1e-9) else None for s, a in zip((wrapped * wrapped).sum(axis=1).tolist(), about.tolist())]


def _whitened(n: int, sums: list[int], axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    wrap = 1 << 64
    small_n, small_sums = (np.array(v, np.uint64).view(np.int64) for v in ([n % wrap], [s % wrap for s in sums]))

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in _matrices(batch):
                if values.shape[1] == len(sums):
                    centred = n * values - np.array(sums, np.float64)
                    squares = _squares(centred, lambda: values.astype(np.int64) * small_n - small_sums)
                    yield pa.RecordBatch.from_arrays(
                        [batch["vec_id"].take(pa.array(rows)), pa.array(squares, pa.int64()),
                         pa.array(list(centred @ axes.T), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])
    return whitened


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Uncorrelated components of unit variance for every row of ``vectors`` (vec_id, embedding).

    Each component c of a vector counts as the integer floor(1024 * c).  Returns for
    each row and each of the ``components`` directions of greatest variance: vec_id,
    component (from 1), n (vectors), deviation (the sum over dimensions of the
    squares of n times the integer less the sum of all; null where it fits no long),
    whitened, explained (share of the variance) and identity_error (how far the
    covariance of the result is from the identity, the same in all rows).

    Vectors that are null, or hold null, non-finite or too large components, take no
    part, nor do those of another length than most.  Directions without variance are
    left out, so equal vectors alone give no rows.  Repeated rows count each, rows
    without an id are treated like any other, an empty table gives an empty result,
    and other columns are ignored.
    """
    spark = vectors.sparkSession
    share_library(spark)
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < TOO_LARGE))
    usable = vectors.select("vec_id", "embedding").where(F.coalesce(fine, F.lit(False)))
    n, sums, matrix = moments(usable)
    roots = largest_roots(symmetric_sums(spark, matrix), components) if len(matrix) else []
    if not roots:
        return spark.createDataFrame([], RESULT)
    axes = directions(matrix, roots) / np.sqrt(np.array(roots, np.float64))[:, None]
    rows = saved(usable.mapInArrow(_whitened(n, sums, axes), "vec_id long, deviation long, whitened array<double>"), "whitened")
    values = [F.col("whitened")[i] for i in range(len(roots))]
    spread = rows.agg(*(F.abs(F.covar_pop(a, b) - int(i == j)) for i, a in enumerate(values) for j, b in enumerate(values[:i + 1]))).first()
    explained = F.array(*(F.lit(float(r / int(np.trace(matrix)))) for r in roots))
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("at")].alias("explained"), F.lit(float(max(spread))).alias("identity_error")))
