"""Passages that repeat between documents, also with small edits, by collinear chaining.

Sampled runs of words (seeds) that occur in several documents tie each document to the
first one that has them.  Seeds have several lengths: the phrases of a passage may each
occur in other, earlier documents, and a longer seed still leads to one that has them together.
Seeds that follow each other in both documents are chained,
with a cost for gaps; chains are then extended and aligned word by word.  A passage that
thousands of documents share gives one link for each of them, never all pairs.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .frames import LOWER_ASCII, join_groups, map_rows, utf8

# A shared run of 9 words always has a common short seed, and one of 6 words often is one.
SEED_WORDS = 6
# Longer seeds: their words, and of how many in a row one is kept.  A shared run of 50 words has one of each.
LONG_SEEDS = ((20, 20), (40, 11))
SIZES = (SEED_WORDS, *(k for k, _ in LONG_SEEDS))
# Seeds packed at a time, and bytes of text whose seeds make up a block of hashes.
BATCH_SEEDS, BLOCK_BYTES = 1 << 18, 1 << 23
# A seed that more rows of a batch hold is linked within the batch.
COMMON = 32
MIN_WORDS = 50
MIN_IDENTITY = 0.8
# Words without a common seed after which a chain ends, and the cost of each such word.
MAX_GAP = 60
GAP_COST = 0.1
# Stretches of words asked from a document begin and end at multiples of this.
ROUND = 32
# Edits that a chain's end is extended over: words left out here and there, least first.
EDITS = sorted(((p, q) for p in range(9) for q in range(9) if p or q), key=lambda e: (max(e), e[0] != e[1]))


def word_hashes(text: bytes) -> np.ndarray:
    """A 32-bit checksum of each word, with A-Z lower-cased."""
    return np.fromiter(map(zlib.crc32, text.translate(LOWER_ASCII).split()), dtype=np.uint32)


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of k words."""
    hashes = np.zeros(max(0, len(words) - k + 1), dtype=np.uint64)
    for i in range(k):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i:len(hashes) + i]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def short_seeds(words: np.ndarray, k: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs of k words whose least pair of words is the first or the last.

    The choice depends on the run alone, so edits next to it do not change it.
    """
    if len(words) < k:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = sliding_window_view(run_hashes(words, 2), k - 1).argmin(1)
    at = np.flatnonzero((least == 0) | (least == k - 2))
    return at, run_hashes(words, k)[at]


def long_seeds(words: np.ndarray, k: int, spread: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs of k words whose hash is least among ``spread`` neighbours."""
    hashes = run_hashes(words, k)
    if not len(hashes):
        return np.zeros(0, np.int64), hashes
    near = sliding_window_view(hashes, min(spread, len(hashes)))
    at = np.unique(near.argmin(1) + np.arange(len(near)))
    return at, hashes[at]


def count_repeats(at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Add to each hash how often it came before, each time within ``MAX_GAP`` words of the last.

    Repetitive stretches of two documents then match in step.
    """
    order = np.argsort(hashes, kind="stable")
    again = np.zeros(len(at), dtype=bool)
    again[1:] = (np.diff(hashes[order]) == 0) & (np.diff(at[order]) <= MAX_GAP)
    place, out = np.arange(len(at)), hashes.copy()
    out[order] += (place - np.maximum.accumulate(np.where(again, 0, place))).astype(np.uint64)
    return out


def all_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of every length: their places (position times the number of lengths, plus the length's number) and hashes."""
    found = [(SEED_WORDS, short_seeds(words)), *((k, long_seeds(words, k, n)) for k, n in LONG_SEEDS)]
    return (np.concatenate([at * len(SIZES) + SIZES.index(k) for k, (at, _) in found]).astype(np.uint32),
            np.concatenate([count_repeats(at, hashes) for _, (at, hashes) in found]))


def first_holders(docs: np.ndarray, places: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the rows by seed, document and place; for each row there the row that begins its seed, and the seed's number of rows."""
    order = np.lexsort((places, docs, seeds))
    fresh = np.flatnonzero(np.diff(seeds[order], prepend=~seeds[order[:1]]))
    counts = np.diff(fresh, append=len(order))
    return order, np.repeat(fresh, counts), np.repeat(counts, counts)


def pack_seeds(docs: np.ndarray, places: np.ndarray, seeds: np.ndarray, blocks: int) -> Iterator[tuple]:
    """One row per block of hashes for a batch of seeds: block, linked, docs, places, seeds.

    Of a seed that very many rows of the batch hold, only the first goes on; the others are
    linked to it here, as pairs of documents and of places.  However common a seed is, a
    block then gets few rows of it from each batch.
    """
    order, first, counts = first_holders(docs, places, seeds)
    docs, places, seeds = docs[order], places[order], seeds[order]
    rest = (counts > COMMON) & (np.arange(len(order)) != first)
    linked = np.flatnonzero(rest & (docs > docs[first]))
    if len(linked):
        pairs = np.stack([linked, first[linked]])
        yield int(seeds[linked[0]] % blocks), True, docs[pairs].tobytes(), places[pairs].tobytes(), b""
    docs, places, seeds = docs[~rest], places[~rest], seeds[~rest]
    # Hashes are in order, and each block has a range of them.
    ends = np.searchsorted(seeds, np.array([-(-(i << 64) // blocks) for i in range(1, blocks)], np.uint64))
    for block, (a, b) in enumerate(zip([0, *ends.tolist()], [*ends.tolist(), len(seeds)])):
        if a < b:
            low = seeds[a:b]
            # The range tells the leading bits; 48 others keep chance matches rare, and passages are compared word by word later.
            yield (block, False, docs[a:b].tobytes(), places[a:b].tobytes(),
                   (low >> np.uint64(16)).astype(np.uint32).tobytes() + low.astype(np.uint16).tobytes())


def match_block(rows: list[tuple]) -> Iterator[tuple[int, int, int, int]]:
    """The matches of one block of seeds, each row with the first document that has its seed: doc_id, other_id, place, other_place."""
    docs, places, seeds, linked = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)], [np.zeros(0, np.uint64)], []
    for done, own, at, packed in rows:
        own, at = np.frombuffer(own, np.int64), np.frombuffer(at, np.uint32)
        if done:
            linked.append((own.reshape(2, -1), at.reshape(2, -1)))
            continue
        docs.append(own)
        places.append(at)
        seeds.append(np.frombuffer(packed, np.uint32, len(at)).astype(np.uint64) << np.uint64(16)
                     | np.frombuffer(packed, np.uint16, offset=4 * len(at)))
    own, at = np.concatenate(docs), np.concatenate(places)
    order, first, _ = first_holders(own, at, np.concatenate(seeds))
    own, at = own[order], at[order]
    later = np.flatnonzero(own > own[first])
    pairs = np.stack([later, first[later]])
    both = np.concatenate([own[pairs], *(d for d, _ in linked)], 1)
    where = np.concatenate([at[pairs], *(a for _, a in linked)], 1)
    for i in range(0, both.shape[1], 1 << 16):
        yield from zip(*[c[i:i + (1 << 16)].tolist() for c in (*both, *where)])


def short_matches(x: int, y: int, size: int, k: int = SEED_WORDS) -> Iterator[tuple[int, int]]:
    """A match of ``size`` words as matches of k words, at places that overlapping long matches share."""
    if size == k:
        yield x, y
    else:
        yield from ((x + i, y + i) for i in range(-x % k, size - k + 1, k))


class Reach:
    """The best value among places added so far that lie in a stretch of ``width`` words.

    Places are cut into strips of that width.  Any stretch is the end of one strip and the
    beginning of the next, and each strip has a Fenwick tree of maxima from either side.
    """

    def __init__(self, width: int):
        self.width = width
        self.strips: dict[tuple[int, bool], list[tuple[float, int]]] = {}

    def add(self, y: int, value: tuple[float, int]) -> None:
        strip, at = divmod(y, self.width)
        for begins, i in ((True, at + 1), (False, self.width - at)):
            tree = self.strips.setdefault((strip, begins), [NOTHING] * (self.width + 1))
            while i <= self.width:
                if value > tree[i]:
                    tree[i] = value
                i += i & -i

    def best(self, last: int) -> tuple[float, int]:
        """The best value of the ``width`` places up to ``last``."""
        strip, at = divmod(last, self.width)
        found = NOTHING
        for key, i in (((strip, True), at + 1), ((strip - 1, False), self.width - at - 1)):
            tree = self.strips.get(key)
            while tree and i > 0:
                if tree[i] > found:
                    found = tree[i]
                i -= i & -i
        return found


NOTHING = (float("-inf"), -1)


def link(pairs: list[tuple[int, int]], k: int, gap_cost: float, max_gap: int) -> tuple[list[float], list[int]]:
    """The score of the best chain that ends at each match, and the match before it there (or -1).

    ``pairs`` are sorted.  A match goes on a run of equal words if it lies on one.  Else it
    follows a match that ends before it in both documents, at most ``max_gap`` words back.
    Here, too, matches are taken in strips: those of the strip before are added from its
    end while this strip's matches ask in reverse, those of the same strip as they come.
    """
    width, scores, before = max_gap - k + 1, [0.0] * len(pairs), [-1] * len(pairs)
    run: dict[int, int] = {}
    runs = []
    for i, (x, y) in enumerate(pairs):
        j = run.get(x - y, -1)
        runs.append(j if j >= 0 and x - pairs[j][0] <= k else -1)
        run[x - y] = i
    # Less the cost of all words up to a match, values of different matches compare at any later place.
    value = lambda j: (scores[j] + gap_cost * sum(pairs[j]), -j)
    begin = 0
    while begin < len(pairs):
        strip = (pairs[begin][0] - k) // width
        end = bisect_left(pairs, ((strip + 1) * width + k,), begin)
        asking = [i for i in range(begin, end) if runs[i] < 0]
        found = {}
        if asking:
            far, j = Reach(width), bisect_left(pairs, (strip * width,)) - 1
            for i in reversed(asking):
                while j >= 0 and pairs[j][0] >= pairs[i][0] - max_gap:
                    far.add(pairs[j][1], value(j))
                    j -= 1
                found[i] = far.best(pairs[i][1] - k)
            near, j = Reach(width), bisect_left(pairs, (strip * width,))
        for i in range(begin, end):
            x, y = pairs[i]
            if runs[i] >= 0:
                scores[i], before[i] = scores[runs[i]] + x - pairs[runs[i]][0], runs[i]
                continue
            while pairs[j][0] <= x - k:
                near.add(pairs[j][1], value(j))
                j += 1
            best, j_best = max(found[i], near.best(y - k))
            linked = k + best - gap_cost * (x + y - 2 * k)
            scores[i], before[i] = (linked, -j_best) if linked > k else (float(k), -1)
        begin = end
    return scores, before


def chains(pairs: list[tuple[int, int]], k: int = SEED_WORDS, gap_cost: float = GAP_COST,
           max_gap: int = MAX_GAP) -> Iterator[list[tuple[int, int]]]:
    """Split matches (position here, position there) into chains that rise in both, best first.

    A chain scores its words less the cost of the words between its matches (see :func:`link`).
    """
    pairs = sorted(set(pairs))
    scores, before = link(pairs, k, gap_cost, max_gap)
    used = [False] * len(pairs)
    for i in sorted(range(len(pairs)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(pairs[i])
            i = before[i]
        if chain:
            yield chain[::-1]


def bends(chain: list[tuple[int, int]], k: int = SEED_WORDS) -> list[tuple[int, int]]:
    """A chain without the matches inside a run of equal words."""
    joined = [u - x == v - y <= k for (x, y), (u, v) in zip(chain, chain[1:])]
    return [m for m, a, b in zip(chain, [False, *joined], [*joined, False]) if not (a and b)]


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Words that an optimal alignment of two short stretches matches."""
    head = _same(a, b)
    a, b = a[head:], b[head:]
    tail = _same(a[::-1], b[::-1])
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    row = np.zeros(len(b) + 1, dtype=np.int64)
    for word in a if len(b) else ():
        row[1:] = np.maximum(row[1:], row[:-1] + (b == word))
        row = np.maximum.accumulate(row)
    return head + tail + int(row[-1])


def extend(a: np.ndarray, b: np.ndarray, matched: int, length: int, min_identity: float) -> tuple[int, int, int]:
    """Lengthen a passage, of which ``matched`` of ``length`` words match, into the words beyond its end.

    An edit is passed when a longer run of equal words follows and the share of matched
    words stays at ``min_identity``.  Returns the words added on each side and those matched.
    """
    i = j = _same(a, b)
    found, left, right = i, a.tolist(), b.tolist()
    while i < len(a) and j < len(b):
        for p, q in EDITS:
            n = max(p, q) + 1
            run = left[i + p:i + p + n]
            if len(run) == n and run == right[j + q:j + q + n]:
                break
        else:
            break
        run = _same(a[i + p:], b[j + q:])
        more = found + _common(a[i:i + p], b[j:j + q]) + run
        if matched + more < min_identity * (length + max(i + p, j + q) + run):
            break
        i, j, found = i + p + run, j + q + run, more
    return i, j, found


def align(here: np.ndarray, there: np.ndarray, xs: list[int], ys: list[int], min_identity: float = MIN_IDENTITY,
          k: int = SEED_WORDS) -> Iterator[tuple[int, int, int, int, float]]:
    """Align the stretches between a chain's seeds and extend it at both ends.

    Yields the two ranges of words and the share of matched words in the longer one.  A
    chain with a lower share than ``min_identity`` is split: its longest part that has
    this share comes first, then those of the rest on either side.
    """
    common = [_common(here[x + k:u + k], there[y + k:v + k]) for x, y, u, v in zip(xs, ys, xs[1:], ys[1:])]
    matched = np.cumsum([0, *common])
    length = np.cumsum([0, *(max(u - x, v - y) for x, y, u, v in zip(xs, ys, xs[1:], ys[1:]))])
    spare = matched - min_identity * length
    todo = [(0, len(xs) - 1)]
    while todo:
        low, high = todo.pop()
        a, b = low, high
        if k + matched[b] - matched[a] < min_identity * (k + max(xs[b] - xs[a], ys[b] - ys[a])):
            # For each last seed, the first one from which enough words match.
            own = spare[low:high + 1]
            first = np.searchsorted(-np.minimum.accumulate(own), -(own + k * (1 - min_identity)))
            last = int(np.argmax(length[low:high + 1] - length[low + first]))
            a, b = low + int(first[last]), low + last
            todo += [part for part in ((low, a - 1), (b + 1, high)) if part[0] <= part[1]]
        found, span = k + int(matched[b] - matched[a]), k + max(xs[b] - xs[a], ys[b] - ys[a])
        right, right_there, more = extend(here[xs[b] + k:], there[ys[b] + k:], found, span, min_identity)
        found, span = found + more, span + max(right, right_there)
        left, left_there, more = extend(here[:xs[a]][::-1], there[:ys[a]][::-1], found, span, min_identity)
        x0, x1, y0, y1 = xs[a] - left, xs[b] + k + right, ys[a] - left_there, ys[b] + k + right_there
        yield x0, x1, y0, y1, (found + more) / max(x1 - x0, y1 - y0)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document has too.

    Returns doc_id, other_id (a document with a smaller id), first_word and last_word of
    the passage here (counted from 0, the last one included), other_first and other_last
    there, and identity.  Null and empty texts have no passages.  Ids should be unique:
    passages that recur only within one id are not reported.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text")).filter("doc_id IS NOT NULL")

    size = source.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES)

    def cut(stream: Iterator[tuple]) -> Iterator[tuple]:
        held: list[tuple] = []
        n = 0
        for key, text in stream:
            places, seeds = all_seeds(word_hashes(text))
            held.append((np.full(len(seeds), key), places, seeds))
            n += len(seeds)
            if n >= BATCH_SEEDS:
                yield from pack_seeds(*map(np.concatenate, zip(*held)), blocks)
                held, n = [], 0
        if n:
            yield from pack_seeds(*map(np.concatenate, zip(*held)), blocks)

    def match(stream: Iterator[tuple]) -> Iterator[tuple]:
        for _, rows in groupby(stream, key=itemgetter(0)):
            yield from match_block([r[1:] for r in rows])

    # Seeds cross the network once, packed, and only those that documents share come out as rows.
    packed = map_rows(source, cut, "block int, linked boolean, docs binary, places binary, seeds binary", batch_rows=64)
    matches = map_rows(packed.repartition("block").sortWithinPartitions("block"), match, "doc_id long, other_id long, place long, other_place long")

    def chain(stream: Iterator[tuple]) -> Iterator[tuple]:
        for (key, other), group in groupby(stream, key=itemgetter(0, 1)):
            at, length = np.divmod(np.array([r[2:] for r in group]), len(SIZES))
            # One short phrase alone is no sign of a passage.
            if len(at) > 1 or length[0, 0]:
                pairs = [pair for (x, y), n in zip(at.tolist(), length[:, 0].tolist()) for pair in short_matches(x, y, SIZES[n])]
                for own in chains(pairs):
                    if len(own) > 1:
                        yield key, other, *map(list, zip(*bends(own)))

    chained = materialize(
        map_rows(matches.repartition("doc_id", "other_id").sortWithinPartitions("doc_id", "other_id"), chain,
                 "doc_id long, other_id long, xs array<int>, ys array<int>")
        .withColumn("chain", F.monotonically_increasing_id()), "chains")
    # Every chain asks both documents for the words around it.  Places are rounded, so that requests for
    # a passage which many documents share are equal, and its words are cut once.
    def request(doc: str, places: str, side: int) -> DataFrame:
        begin = F.greatest(F.lit(0), F.col(places)[0] - min_words)
        end = F.element_at(places, -1) + SEED_WORDS + min_words
        return chained.select(F.struct(
            F.col(doc).alias("doc"), (begin - begin % ROUND).alias("begin"), (end + ROUND - end % ROUND).alias("end")).alias("place"),
            "chain", F.lit(side).alias("side"))

    asked = request("doc_id", "xs", 0).unionByName(request("other_id", "ys", 1))
    places = asked.groupBy("place").agg(F.count("*").alias("n")).groupBy(F.col("place.doc").alias("asked")).agg(
        F.collect_list("place.begin").alias("begins"), F.collect_list("place.end").alias("ends"), F.collect_list("n").alias("counts"))

    def cut_words(stream: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, begins, ends, counts in stream:
            words = word_hashes(text)
            for begin, end, n in zip(begins, ends, counts):
                yield key, begin, end, n, words[begin:end].tobytes()

    stretches = materialize(
        map_rows(source.join(places, F.col("doc_id") == F.col("asked")).select("doc_id", "text", "begins", "ends", "counts"),
                 cut_words, "doc long, begin int, end int, n long, words binary")
        .select(F.struct("doc", "begin", "end").alias("place"), "n", "words"), "stretches")
    slices = join_groups(asked, stretches, "place", "n").select("chain", "side", F.col("place.begin").alias("begin"), "words")
    side = lambda s: F.min(F.when(F.col("side") == s, F.struct("begin", "words")))
    both = slices.groupBy("chain").agg(side(0).alias("here"), side(1).alias("there")).join(chained, "chain")

    def verify(stream: Iterator[tuple]) -> Iterator[tuple]:
        for key, other, xs, ys, x_from, here, y_from, there in stream:
            for x0, x1, y0, y1, identity in align(np.frombuffer(here, np.uint32), np.frombuffer(there, np.uint32),
                                                  [x - x_from for x in xs], [y - y_from for y in ys], min_identity):
                if min(x1 - x0, y1 - y0) >= min_words and identity >= min_identity:
                    yield key, other, x0 + x_from, x1 + x_from - 1, y0 + y_from, y1 + y_from - 1, identity

    verified = map_rows(
        both.select("doc_id", "other_id", "xs", "ys", "here.begin", "here.words", F.col("there.begin").alias("b"),
                    F.col("there.words").alias("w")), verify,
        "doc_id long, other_id long, first_word long, last_word long, other_first long, other_last long, identity double")
    # Of passages from the same document, one that lies within another here is left out.
    earlier = Window.partitionBy("doc_id", "other_id").orderBy(
        "first_word", F.desc("last_word"), F.desc("identity"), "other_first", "other_last").rowsBetween(Window.unboundedPreceding, -1)
    return verified.withColumn("reached", F.max("last_word").over(earlier)).filter(
        "reached IS NULL OR last_word > reached").drop("reached")
