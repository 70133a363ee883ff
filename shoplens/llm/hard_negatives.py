"""Hard negatives for contrastive training, from an inverted multi-index.

For an anchor and one of its positives, a hard negative is a row of another
label that scores nearly as high as the positive. The rows are dealt into
blocks, and each block indexes its own: both halves of a vector go to their
nearest codeword, and the two codewords name the row's cell. A cell's scores
stay below the sum of what its two codewords and their radii allow, so a search
takes the cells from the highest sum down, and ends once no cell left can change
a window of scores that is being filled. Results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.frames import read_corpus, stored

SCALE = 256
CODEWORDS = 16
SAMPLE = 20_000
BLOCK_ROWS = 65_536
CHUNK_QUERIES = 16_384
BATCH_ROWS = 1024
ANY_SCORE = 1 << 62


def codebook(sample: np.ndarray, size: int = CODEWORDS, passes: int = 8) -> np.ndarray:
    """At most ``size`` codewords for the rows of ``sample``, by k-means; zeros if it has none."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    points = np.unique(sample, axis=0)
    centres = points[np.random.default_rng(0).permutation(len(points))[:size]].astype(np.float64)
    for _ in range(passes):
        nearest = _distances(sample, centres).argmin(axis=1)
        for c in range(len(centres)):
            if (members := nearest == c).any():
                centres[c] = sample[members].mean(axis=0)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


class CellIndex:
    """The rows of one block by cell; ``books`` has the codewords of both halves."""

    def __init__(self, books: tuple[np.ndarray, np.ndarray], vectors: np.ndarray) -> None:
        self.books, self.half = books, books[0].shape[1]
        halves, codes, self.reach = (vectors[:, : self.half], vectors[:, self.half :]), [], []
        for rows, book in zip(halves, books):
            far = _distances(rows, book)
            code = far.argmin(axis=1)
            reach = np.full(len(book), -1.0)
            np.maximum.at(reach, code, far[np.arange(len(rows)), code])
            codes.append(code)
            self.reach.append(reach)
        cells = codes[0] * len(books[1]) + codes[1]
        self.order = np.argsort(cells, kind="stable")
        self.ends = np.cumsum(np.bincount(cells, minlength=len(books[0]) * len(books[1])))

    def _bounds(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each half the codewords in use, highest bound first, and those bounds."""
        for part, book, reach in zip((query[: self.half], query[self.half :]), self.books, self.reach):
            size = np.sqrt((part**2).sum())
            spare = 1e-6 + 1e-9 * size * (np.sqrt((book**2).sum(axis=1)) + reach)  # for rounding
            used = np.flatnonzero(reach >= 0)
            bound = (book @ part + size * reach + spare)[used]
            high = np.argsort(-bound, kind="stable")
            yield used[high], bound[high]

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """All rows in batches, each with a bound on its scores and all later ones."""
        (first, high), (second, low) = self._bounds(query)
        heap, batch, size, top = [(-(high[0] + low[0]), 0, 0)], [], 0, None
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < len(low):
                heappush(heap, (-(high[i] + low[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(high):
                heappush(heap, (-(high[i + 1] + low[0]), i + 1, 0))
            cell = first[i] * len(self.books[1]) + second[j]
            rows = self.order[self.ends[cell - 1] if cell else 0 : self.ends[cell]]
            if len(rows):
                top = -bound if top is None else top
                batch.append(rows)
                size += len(rows)
            if batch and (size >= BATCH_ROWS or not heap):
                yield top, np.concatenate(batch)
                batch, size, top = [], 0, None


def fill_windows(index: CellIndex, vectors, ids, may, query, windows: list[tuple[int, int]], count: int) -> list[tuple]:
    """For each window (low, high) the first ``count`` rows whose score lies in it.

    Higher scores come first, ties by smaller id. ``may`` tells which rows may
    be taken. A window is done when it is full and no row left can score as
    high as its last one, or when all rows left score below it.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
    for bound, rows in index.visit(query):
        open_windows = [
            w for w, (low, _) in enumerate(windows)
            if bound >= low and not (len(found[w][0]) == count and found[w][0][-1] > bound)
        ]
        if not open_windows:
            break
        rows = rows[may[rows]]
        scores = (vectors[rows] @ query).astype(np.int64)
        for w in open_windows:
            low, high = windows[w]
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                s, i = np.append(found[w][0], scores[inside]), np.append(found[w][1], ids[rows[inside]])
                best = np.lexsort((i, -s))[:count]
                found[w] = s[best], i[best]
    return found


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Whole numbers as floats where all products are exact in them, else as integers."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    exact = len(values) == 0 or float(np.abs(values.astype(np.float64)).max()) ** 2 * width < 2**52
    return values.astype(np.float64) if exact else values


def _search(rows: DataFrame, queries: DataFrame, books, sizes, same_label: bool, count: int) -> DataFrame:
    """The first ``count`` rows of each window of each query: query_id, target, found_id, score.

    ``queries`` has query_id, label, vector and ``windows``, an array of
    (target, low, high). Every query meets every block once; no more than
    ``CHUNK_QUERIES`` of them at a time, about.
    """
    width, blocks, chunks = sizes
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def part(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def solve(block: pa.Table, chunk: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if block.num_rows and chunk.num_rows:
            vectors, asked = _matrix(block["vector"], width), _matrix(chunk["vector"], width)
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            index = CellIndex(shared.value, vectors)
            for query, own, label, windows in zip(
                asked, chunk["query_id"].to_pylist(), chunk["label"].to_pylist(), chunk["windows"].to_pylist()
            ):
                may = (labels == label) & (ids != own) if same_label else labels != label
                spans = [(w["low"], w["high"]) for w in windows]
                for w, (scores, found) in zip(windows, fill_windows(index, vectors, ids, may, query, spans, count)):
                    out.append((np.full(len(found), own), np.full(len(found), w["target"]), found, scores))
        columns = [np.concatenate(c) if out else np.zeros(0, np.int64) for c in (zip(*out) if out else [()] * 4)]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "target", "found_id", "score"])

    dealt = rows.select("vec_id", "label", "vector", part("vec_id", blocks).alias("block"), every(chunks).alias("chunk"))
    asked = queries.select("*", part("query_id", chunks).alias("chunk"), every(blocks).alias("block"))
    found = (
        dealt.groupBy("block", "chunk")
        .cogroup(asked.groupBy("block", "chunk"))
        .applyInArrow(solve, "query_id long, target long, found_id long, score long")
    )
    order = Window.partitionBy("query_id", "target").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` with each component as the whole number below ``scale`` times it.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part. Of rows that share an id the least one stays.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    kept = kept.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("r"))
    return kept.groupBy("vec_id").agg(F.min("r").alias("r")).select("vec_id", "r.label", "r.vector")


def hard_negatives(
    vectors: DataFrame, anchor: Column, count: int = 5, least_percent: int = 80, most_percent: int = 100
) -> DataFrame:
    """The first ``count`` hard negatives of each anchor and each of its first ``count`` positives.

    ``vectors`` has distinct vec_id, a label and whole numbers as ``vector``;
    shorter vectors count as filled up with zeros, and scores must fit 64 bits.
    A score is the inner product with the anchor; higher ones come first, ties
    by smaller vec_id. Positives are other rows of the anchor's label, and
    negatives rows of another label whose score is at least ``least_percent``
    and at most ``most_percent`` of the positive's. Columns: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    Codewords come from at most ``SAMPLE`` rows; the index holds every row.
    """
    rows = stored(vectors.select("vec_id", "label", "vector", F.coalesce(anchor, F.lit(False)).alias("asks")))
    n, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"]
    sample = drawn.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)
    books = codebook(sample[:, : width // 2]), codebook(sample[:, width // 2 :])
    tasks = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    sizes = width, max(tasks, -(-n // BLOCK_ROWS)), -(-max(asking, 1) // CHUNK_QUERIES)

    asked = stored(rows.filter("asks").select(F.col("vec_id").alias("query_id"), "label", "vector"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("target"), F.lit(-ANY_SCORE).alias("low"), F.lit(ANY_SCORE).alias("high")))
    positives = stored(_search(rows, asked.withColumn("windows", whole), books, sizes, True, count))

    score = F.col("score")
    percent = score.cast("decimal(20,0)") / F.lit(100)
    low, high = F.ceil(percent * least_percent).cast("long"), F.floor(percent * most_percent).cast("long")
    spans = positives.select("query_id", F.struct(F.col("found_id").alias("target"), low.alias("low"), high.alias("high")).alias("w"))
    spans = spans.groupBy("query_id").agg(F.collect_list("w").alias("windows"))
    negatives = _search(rows, asked.join(spans, "query_id"), books, sizes, False, count)
    return negatives.join(
        positives.select("query_id", F.col("found_id").alias("target"), score.alias("positive_score")), ["query_id", "target"]
    ).select(
        F.col("query_id").alias("anchor_id"),
        F.col("target").alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def embedding_hard_negatives(spark: SparkSession, base_dir: str, every: int = 100) -> DataFrame:
    """Hard negatives of the stored embeddings, for anchors whose vec_id is divisible by ``every``."""
    vectors = whole_vectors(read_corpus(spark, base_dir, "embeddings"))
    return hard_negatives(vectors, F.col("vec_id") % every == 0)
