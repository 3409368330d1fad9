"""Language identification by prediction with partial matching (PPM).

For each language, counts of every byte after the bytes before it form context trees of
all orders up to ``ORDER``.  A byte unseen in its context is coded by an escape and then
by the next shorter context.  With counts frozen after training, a byte's code length
depends on its last ``ORDER`` bytes alone, so lengths are tabulated once for all known
byte sequences and a text is scored by array look-ups.  The language with the shortest
code for the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import map_rows, ship_package

ORDER = 4
# Training texts per language, on average; bounds the model and the counts gathered for it.
TRAINING_TEXTS = 1500
UNDETERMINED = "und"
_BLOCK = 1 << 19


def pieces(text: str, order: int = ORDER) -> Iterator[bytes]:
    """The lower-cased text as UTF-8 in bounded pieces, each led by the ``order`` bytes before it.

    A text begins as if after line breaks.
    """
    data = b"\n" * order + text.lower().encode("utf-8", "replace")
    for at in range(order, len(data), _BLOCK):
        yield data[at - order:at + _BLOCK]


def sequences(data: list[bytes], order: int = ORDER) -> np.ndarray:
    """Each byte of the pieces with the ``order`` bytes before it, as one integer."""
    raw = np.frombuffer(b"".join(data), dtype=np.uint8)
    out = raw.astype(np.uint64)
    for back in range(1, order + 1):
        out[back:] |= raw[:-back].astype(np.uint64) << np.uint64(8 * back)
    sizes = np.array([len(d) for d in data])
    inner = np.ones(len(out), dtype=bool)
    inner[((np.cumsum(sizes) - sizes)[:, None] + np.arange(order)).ravel()] = False
    return out[inner]


class Model:
    """Code lengths in bits for every byte sequence seen in training, per order."""

    def __init__(self, languages: list[str], owner: np.ndarray, grams: np.ndarray, counts: np.ndarray, order: int = ORDER):
        self.languages, self.order, self.levels = languages, order, []
        shorter = np.full((1, len(languages)), 8.0)  # below order 0 every byte takes 8 bits
        lookup = lambda g: np.zeros(len(g), dtype=np.int64)
        for k in range(order + 1):
            keep = np.uint64((1 << 8 * (k + 1)) - 1)
            keys, at = np.unique(grams & keep, return_inverse=True)
            n = np.zeros((len(keys), len(languages)))
            np.add.at(n, (at, owner), counts)
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
            np.add.at(total, of, n)
            np.add.at(kinds, of, n > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                # Each kind of byte seen adds one count for the escape; a context never seen costs nothing to leave.
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
                seen = -np.log2(n / (total + kinds)[of])
            known = np.where(n > 0, seen, escape[of] + shorter[lookup(keys & (keep >> np.uint64(8)))])
            self.levels.append((keys, known.astype(np.float32), contexts, escape.astype(np.float32)))
            shorter, lookup = known, lambda g, keys=keys: np.searchsorted(keys, g)

    def lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits each language takes for the last byte of each sequence."""
        out = np.zeros((len(grams), len(self.languages)), dtype=np.float32)
        todo = np.arange(len(grams))
        for k in range(self.order, -1, -1):
            keys, known, contexts, escape = self.levels[k]
            own = grams[todo] & np.uint64((1 << 8 * (k + 1)) - 1)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            hit = keys[at] == own
            out[todo[hit]] += known[at[hit]]
            todo, own = todo[~hit], own[~hit] >> np.uint64(8)
            at = np.minimum(np.searchsorted(contexts, own), len(contexts) - 1)
            left = contexts[at] == own
            out[todo[left]] += escape[at[left]]
        out[todo] += 8.0
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language and its share of belief (0 to 1) for each text."""
        bits = np.zeros((len(texts), len(self.languages)))
        usable = [i for i, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        held, owners, size = [], [], 0

        def settle() -> None:
            lengths = self.lengths(sequences(held, self.order))
            sizes = np.array([len(d) - self.order for d in held])
            np.add.at(bits, owners, np.add.reduceat(lengths, np.cumsum(sizes) - sizes, axis=0, dtype=np.float64))

        for i in usable:
            for piece in pieces(texts[i], self.order):
                held.append(piece)
                owners.append(i)
                size += len(piece)
                if size >= _BLOCK:
                    settle()
                    held, owners, size = [], [], 0
        if held:
            settle()
        out = [(UNDETERMINED, 0.0)] * len(texts)
        for i in usable:
            belief = np.exp2(bits[i].min() - bits[i])
            out[i] = self.languages[int(bits[i].argmin())], float(belief.max() / belief.sum())
        return out


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", order: int = ORDER,
          per_language: int = TRAINING_TEXTS) -> Model:
    """Count byte sequences by language over about ``per_language`` distinct texts of each.

    Texts are drawn by a hash of their content, so the same table gives the same model.
    Copies count once, and a language with no more distinct texts than that learns from all.
    Rows without text or language are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    rows = rows.withColumn("hash", F.xxhash64("text"))
    sizes = {r["lang"]: r["count"] for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0), order)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))])
    number = F.create_map(*[F.lit(x) for k, lang in enumerate(languages) for x in (lang, k)])
    drawn = rows.filter(F.pmod("hash", F.lit(1 << 40)) < share[F.col("lang")] * (1 << 40)).dropDuplicates(["lang", "hash"])

    def count(stream: Iterator[tuple]) -> Iterator[tuple]:
        texts: dict[int, list[bytes]] = {}
        for text, lang in stream:
            texts.setdefault(lang, []).extend(pieces(text, order))
        for lang, own in ((k, v) for k, v in texts.items() if v):
            keys, n = np.unique(sequences(own, order), return_counts=True)
            yield from zip([lang] * len(keys), keys.view(np.int64).tolist(), n.tolist())

    counts = map_rows(drawn.select("text", number[F.col("lang")]), count, "lang int, gram long, n long")
    table = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    return Model(languages, table["lang"].to_numpy(), table["gram"].to_numpy().view(np.uint64),
                 table["n"].to_numpy().astype(float), order)


def language(model: Model, docs: DataFrame, text_col: str = "text") -> Column:
    """A column with ``lang`` and ``score`` of each text; ``und`` and 0 where it is null or has no letter."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            langs, scores = zip(*shared.value.predict(batch.to_pylist()))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(run, "lang string, score double")(F.col(text_col))
