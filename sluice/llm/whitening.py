"""Whitening of vectors by components that are computed exactly.

Vectors become integers, so their scatter matrix is exact. Its characteristic polynomial is found
modulo many primes, by reduction to Hessenberg form, and put together by Chinese remaindering. A
polynomial with real roots only tells by its signs how many lie above a number, which isolates the
eigenvalues to any precision; inverse iteration in long integers then gives the null space of the
matrix less an eigenvalue, which is the component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.staging import stage
from sluice.sources.tables import read_table

COMPONENTS = 4
#: A unit of a vector's entries becomes this many steps.
STEPS = 256
#: Bits after the point of eigenvalues, and of the numbers in inverse iteration.
_ROOT_BITS, _BITS = 64, 320
#: Integers are multiplied in parts of this many bits, this many rows at once: sums stay exact in a double.
_PART_BITS, _ROWS = 16, 1 << 18


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``x``, the entries of ``embedding`` in whole steps, without rows that have none.

    Vectors that are null or hold null or non-finite entries go.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    return vectors.where(_usable(F.col("embedding"))).withColumn("x", steps)


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """Integer vectors as the rows of a matrix, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


@dataclass
class Scatter:
    """Exact sums over the fit list: ``n`` vectors, their ``sums``, and ``n`` squared times their covariance."""

    n: int
    sums: list[int]
    matrix: list[list[int]]


def scatter(fit: DataFrame) -> Scatter:
    """Sums of products over ``fit``, a table of distinct integer vectors ``x``.

    Every task multiplies its vectors in parts of 16 bits; the parts are summed by Spark, and only
    sums, a fixed number for each pair of dimensions, come to the driver.
    """
    n, size = fit.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    size = size or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, _ROWS):
                rest, parts = _matrix(batch.column("x").slice(k, _ROWS), size), []
                rest = np.c_[np.ones(len(rest), np.int64), rest]  # products with 1 are the sums
                while rest.min() < -(1 << _PART_BITS - 1) or rest.max() >= 1 << _PART_BITS - 1:
                    parts.append((rest & (1 << _PART_BITS) - 1).astype(np.float64))
                    rest = rest >> _PART_BITS
                parts.append(rest.astype(np.float64))
                row, column = np.triu_indices(size + 1)
                for i, one in enumerate(parts):
                    for j, other in enumerate(parts):
                        sums = (one.T @ other)[row, column].astype(np.int64)
                        yield pa.RecordBatch.from_pydict({
                            "row": row.astype(np.int32), "column": column.astype(np.int32),
                            "part": np.full(len(row), i + j, np.int32), "sum": sums})

    found = fit.select("x").mapInArrow(run, "row int, column int, part int, sum long")
    products = [[0] * (size + 1) for _ in range(size + 1)]
    for row, column, part, total in found.groupBy("row", "column", "part").agg(F.sum(F.col("sum").cast("decimal(38,0)"))).collect():
        products[row][column] += int(total) << _PART_BITS * part
    sums = products[0][1:] if size else []
    matrix = [[0] * size for _ in range(size)]
    for i in range(size):
        for j in range(i, size):
            matrix[i][j] = matrix[j][i] = n * products[i + 1][j + 1] - sums[i] * sums[j]
    return Scatter(n, sums, matrix)


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide all numbers below 3.2 billion."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        power = pow(base, odd, n)
        if power not in (1, n - 1) and all((power := power * power % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients, lowest first, of a matrix's characteristic polynomial modulo a prime below 2**31."""
    h = matrix % prime
    size = len(h)
    for k in range(size - 2):  # similar matrix with zeros below the first subdiagonal
        below = np.flatnonzero(h[k + 1:, k])
        if not below.size:
            continue
        pivot = k + 1 + int(below[0])
        if pivot != k + 1:
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % prime) % prime
        # products are below the prime before they are summed
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % prime).sum(axis=1)) % prime
    known = np.zeros((size + 1, size + 1), np.int64)  # the polynomials of the leading blocks
    known[0, 0] = 1
    for k in range(size):
        known[k + 1, 1:] = known[k, :-1]
        known[k + 1] = (known[k + 1] - h[k, k] * known[k] % prime) % prime
        product = 1
        for j in range(k - 1, -1, -1):
            product = product * int(h[j + 1, j]) % prime
            if not product:
                break
            known[k + 1] = (known[k + 1] - int(h[j, k]) * product % prime * known[j] % prime) % prime
    return known[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients, lowest first, for a symmetric matrix of integers without negative eigenvalues.

    The primes are dealt to Spark tasks. Their number follows from the trace, which bounds every
    coefficient.
    """
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    bound = max(math.comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes, product, candidate = [], 1, (1 << 31) - 1
    while product <= 2 * bound:
        if _is_prime(candidate):
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    shared = spark.sparkContext.broadcast(matrix)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.array(shared.value, object)
        for batch in batches:
            for prime in batch.column("prime").to_pylist():
                found = polynomial_modulo((exact % prime).astype(np.int64), prime)
                yield pa.RecordBatch.from_pydict({"prime": [prime], "coefficients": [found.tolist()]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame(pa.table({"prime": primes})).repartition(tasks)
    exact = [0] * (size + 1)
    for prime, coefficients in dealt.mapInArrow(run, "prime long, coefficients array<long>").collect():
        others = product // prime
        weight = others * pow(others, -1, prime)
        exact = [(total + c * weight) % product for total, c in zip(exact, coefficients)]
    return [c - product if 2 * c > product else c for c in exact]


def _roots_above(polynomial: list[int], at: int) -> int:
    """How many roots are greater than ``at``, where all are real: the changes of sign after shifting by it."""
    shifted = list(polynomial)
    for k in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, k - 1, -1):
            shifted[j] += at * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(polynomial: list[int], at: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * at + c
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], count: int, bits: int = _ROOT_BITS) -> list[int]:
    """The greatest positive roots, falling, each as often as it occurs, times ``2**bits`` and rounded up."""
    high = 1
    while _roots_above(polynomial, high):
        high *= 2
    finer = [c << bits * (len(polynomial) - 1 - k) for k, c in enumerate(polynomial)]  # roots times 2**bits
    roots = []
    for k in range(min(count, _roots_above(polynomial, 0))):
        # more than k roots are above ``low``, and no more than k above ``top``
        low, top, scale, current = 0, high, 0, polynomial
        above_low, above_top = _roots_above(polynomial, 0), 0
        while top - low > 1 or not scale:
            if top - low == 1:
                low, top, scale, current = low << bits, top << bits, bits, finer
            middle = (low + top) // 2
            if above_low - above_top == 1:  # a single root: the sign tells on which side it is
                sign = _sign(current, middle)
                right = sign and sign != (_sign(current, top) or -sign)
            else:
                above = _roots_above(current, middle)
                right = above > k
                above_low, above_top = (above, above_top) if right else (above_low, above)
            low, top = (middle, top) if right else (low, middle)
        roots.append(top)
    return roots


def _solver(matrix: np.ndarray):
    """Solves linear equations with numbers of ``_BITS`` bits after the point, for one matrix and many right sides."""
    left, size = matrix.copy(), len(matrix)
    order = np.arange(size)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(left[k:, k])))
        left[[k, pivot]], order[[k, pivot]] = left[[pivot, k]], order[[pivot, k]]
        left[k, k] = left[k, k] or 1  # an eigenvalue that is exact: as close to it as numbers get
        left[k + 1:, k] = (left[k + 1:, k] << _BITS) // left[k, k]
        left[k + 1:, k + 1:] -= left[k + 1:, k, None] * left[k, k + 1:] >> _BITS

    def solve(right: np.ndarray) -> np.ndarray:
        right = right[order]
        for k in range(size):
            right[k + 1:] -= left[k + 1:, k] * right[k] >> _BITS
        for k in reversed(range(size)):
            right[k] = (right[k] << _BITS) // left[k, k]
            right[:k] -= left[:k, k] * right[k] >> _BITS
        return right

    return solve


def components(matrix: list[list[int]], roots: list[int]) -> np.ndarray:
    """A unit eigenvector for each of the falling eigenvalues ``roots``, at right angles to those before it."""
    exact = np.array(matrix, object)
    found: list[np.ndarray] = []

    def unit(vector: np.ndarray) -> np.ndarray:
        for other in found:
            vector = vector - (other * (int((vector * other).sum()) >> _BITS) >> _BITS)
        return (vector << _BITS) // math.isqrt(int((vector * vector).sum()))

    for k, root in enumerate(roots):
        shifted = exact << _BITS
        np.fill_diagonal(shifted, shifted.diagonal() - (root + 1 << _BITS - _ROOT_BITS))
        solve = _solver(shifted)
        vector = unit(np.array([pow(3 + k, i + 1, (1 << 31) - 1) << _BITS for i in range(len(exact))], object))
        for _ in range(3):
            vector = unit(solve(vector))
        found.append(vector)
    return np.array([[x / (1 << _BITS) for x in vector] for vector in found])


@dataclass
class Whitening:
    """The components of a fit list, with the variance along each and its share of the whole."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: list[float]
    explained: list[float]


def fit_whitening(spark: SparkSession, fit: DataFrame, count: int = COMPONENTS) -> Whitening:
    """The ``count`` strongest components of ``fit``, a stored table of distinct integer vectors ``x``.

    There are fewer where the vectors span fewer dimensions, and none for equal vectors or no rows.
    """
    sums = scatter(fit)
    trace = sum(sums.matrix[i][i] for i in range(len(sums.matrix)))
    if not trace:
        return Whitening(sums.n, sums.sums, np.zeros((0, len(sums.sums))), [], [])
    roots = largest_roots(characteristic_polynomial(spark, sums.matrix), count)
    scale = 1 << _ROOT_BITS
    return Whitening(
        sums.n, sums.sums, components(sums.matrix, roots),
        [root / (scale * sums.n ** 2) for root in roots], [root / (scale * trace) for root in roots])


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` (with integer vectors ``x``) and ``whitened``, one number for each component, and ``deviation``.

    ``deviation`` is the squared distance from the mean, times ``n`` squared: an exact whole number,
    null where a long cannot hold it. Columns of these names are replaced.
    """
    vectors = vectors.drop("whitened", "deviation")
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        mean = np.array([total / fitted.n for total in fitted.sums])
        wrapped = np.array([total % (1 << 64) for total in fitted.sums], np.uint64)
        scaled = fitted.components.T / np.sqrt(fitted.variances)
        for batch in batches:
            x = _matrix(batch.column("x"), len(mean))
            centred = x - mean
            # whole numbers wrap around without harm as long as the result is in range
            exact = (x.view(np.uint64) * np.uint64(fitted.n) - wrapped).view(np.int64)
            fits = ((centred * fitted.n) ** 2).sum(axis=1) < 2.0 ** 63
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(list(centred @ scaled), pa.list_(pa.float64())), pa.array((exact * exact).sum(axis=1), mask=~fits)
            ], names=[*batch.schema.names, "whitened", "deviation"])

    schema = vectors.withColumn("whitened", F.array(F.lit(0.0))).withColumn("deviation", F.lit(None).cast("long")).schema
    return vectors.mapInArrow(run, schema)


def identity_error(fit: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened ``fit`` is from the identity, at most; null without components."""
    count = len(model.variances)
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    if not pairs:
        return None
    whitened = F.col("whitened")
    found = whiten(fit, model).agg(*[F.covar_pop(whitened[i], whitened[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def fit_list(vectors: DataFrame) -> DataFrame:
    """Every different integer vector ``x`` of ``vectors`` once, stored."""
    return stage(vectors.select("x").distinct(), "fit-list")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors of ``embeddings`` along their strongest components, a row for each vector and component."""
    vectors = whole_numbers(read_table(spark, folder, "embeddings").select("vec_id", "embedding")).select("vec_id", "x")
    fit = fit_list(vectors)
    model = fit_whitening(spark, fit)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(identity_error(fit, model)).cast("double").alias("identity_error"))
