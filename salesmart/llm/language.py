"""Language identification with hyperdimensional letter-triple profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector by rotating the first two and multiplying, and a text is the sum
of its triples. The prototype of a language is the sum of the normalized vectors
of its sample texts. A text gets the language whose prototype is nearest by
cosine.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.samples import sample_rows

DIMENSIONS = 1024
SYMBOLS = 128  # 0 stands for what is between words; letters of one alphabet get different numbers
KEPT_TRIPLES = 60_000
SAMPLE_PER_LANGUAGE = 400
UNDETERMINED = "und"
FAR = 6  # for a normal distribution, over 4 standard deviations below the mean


@cache
def _symbols() -> np.ndarray:
    """The symbol of every code point: 0 unless it is a letter, upper case as lower case."""
    table = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = 1 + ord(chr(code).lower()[0]) % (SYMBOLS - 1)
    return table


class Bundler:
    """Turns texts into vectors; keeps the vectors of recent letter triples."""

    def __init__(self):
        signs = np.random.default_rng(11).integers(0, 2, (SYMBOLS, DIMENSIONS), np.int8) * 2 - 1
        self.letters = [np.roll(signs, shift, axis=1).astype(np.int8) for shift in (2, 1, 0)]
        self._forget()

    def _forget(self) -> None:
        self.place = np.full(SYMBOLS**3, -1, np.int32)
        self.vectors = np.empty((KEPT_TRIPLES, DIMENSIONS), np.int8)
        self.kept = 0

    def _vectors(self, triples: np.ndarray) -> np.ndarray:
        """The bound vectors of distinct triples."""
        new = triples[self.place[triples] < 0]
        if self.kept + len(new) > KEPT_TRIPLES:
            self._forget()
            new = triples
        a, b, c = new // SYMBOLS**2, new // SYMBOLS % SYMBOLS, new % SYMBOLS
        bound = self.letters[0][a] * self.letters[1][b] * self.letters[2][c]
        if len(new) > KEPT_TRIPLES:
            return bound
        self.place[new] = np.arange(self.kept, self.kept + len(new))
        self.vectors[self.kept : self.kept + len(new)] = bound
        self.kept += len(new)
        return self.vectors[self.place[triples]]

    def bundle(self, text: str | None) -> np.ndarray | None:
        """The unit vector of a whole text; None if it has no letter."""
        found = _symbols()[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
        if not found.any():
            return None
        found = np.r_[0, found, 0]
        found = found[np.r_[True, (found[1:] != 0) | (found[:-1] != 0)]]
        triples = (found[:-2] * SYMBOLS + found[1:-1]) * SYMBOLS + found[2:]
        triples, counts = np.unique(triples, return_counts=True)
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(triples), 8192):
            part = self._vectors(triples[at : at + 8192]).astype(np.float32)
            total += counts[at : at + 8192].astype(np.float32) @ part
        return total / max(np.linalg.norm(total), 1e-30)


@cache
def _bundler() -> Bundler:
    return Bundler()


def _size(text: str) -> int:
    """Size class of a text: the bit length of its number of letters."""
    return int(np.count_nonzero(_symbols()[np.frombuffer(text.encode("utf-32-le"), np.uint32)])).bit_length()


def learn_languages(
    labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> dict[str, np.ndarray]:
    """Prototype vectors of the languages of labelled texts.

    Learns from at most ``sample_per_language`` texts of each language, those
    whose ids and texts have the smallest hashes. Repeated rows count once, and
    rows with a NULL language are ignored.
    """
    return learn_languages_and_bounds(labelled, id, text, lang, sample_per_language)[0]


def learn_languages_and_bounds(
    labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Prototypes as ``learn_languages`` gives them, and the least score of a text in a language by size class."""
    rows = labelled.select(F.col(id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id", "text"), "id", "text")
    # Twice as many are offered, so that enough are left whatever the hashes are.
    chosen = sample_rows(rows, 2 * sample_per_language, by="lang") \
        .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= sample_per_language)

    def prototype(group: pa.Table) -> pa.Table:
        vectors = [v for t in group.column("text") if (v := _bundler().bundle(t.as_py())) is not None]
        total = np.sum(vectors, axis=0, dtype=np.float64) if vectors else np.zeros(0)
        # Each text is compared with the others only, as a text that was not learned from would be.
        rest = [total - v for v in vectors] if len(vectors) > 1 else []
        scores = [float(v @ r / max(np.linalg.norm(r), 1e-30)) for v, r in zip(vectors, rest)]
        sizes = [size for t in group.column("text") if (size := _size(t.as_py() or ""))][: len(scores)]
        return pa.table({
            "lang": group.column("lang")[:1], "vector": pa.array([total.tolist()], pa.list_(pa.float64())),
            "sizes": pa.array([sizes], pa.list_(pa.int32())), "scores": pa.array([scores], pa.list_(pa.float64()))})

    schema = "lang string, vector array<double>, sizes array<int>, scores array<double>"
    found = sorted(chosen.select("lang", "text").groupBy("lang").applyInArrow(prototype, schema).collect())
    prototypes = {r.lang: np.array(r.vector) / np.linalg.norm(r.vector) for r in found if r.vector}
    sizes, scores = (np.array([x for r in found for x in r[k]]) for k in ("sizes", "scores"))
    return prototypes, _least_scores(sizes, scores)


def _least_scores(sizes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The score below which a text of each size class is unlike all that have a language.

    It lies far below the lower quartile of the texts of about that size, measured by the distance
    of the quartile from the median, and further down the fewer there are. A few wrongly
    labelled texts do not move it. It never falls as texts get longer, since scores rise with the
    size, and there is none for texts shorter than all.
    """
    least = np.zeros(64)
    for size in range(64):
        alike = scores[np.abs(sizes - size) <= 1]
        if len(alike):
            quartile, median = np.quantile(alike, (0.25, 0.5))
            least[size] = (quartile - FAR * (median - quartile)) * (1 - len(alike) ** -0.5)
    least[: int(sizes.min(initial=64))] = 0
    return np.maximum.accumulate(np.maximum(least, 0))


def nearest_language(
    text: Column | str, prototypes: dict[str, np.ndarray], least_scores: np.ndarray | None = None
) -> Column:
    """The nearest language of a text column: a struct of ``lang`` and ``score``.

    ``score`` is the cosine with the prototype, 0 if it is negative. Texts that
    are NULL or have no letter, and all texts if no language was learned, get
    ``und`` and 0. Of equally near languages, the first by name counts. With
    ``least_scores``, texts that score less than those of their size must get
    ``und`` and their score.
    """
    names = list(prototypes)
    known = np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSIONS)

    @F.arrow_udf("lang string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            vector = _bundler().bundle(value.as_py()) if names else None
            if vector is None:
                found.append((UNDETERMINED, 0.0))
            else:
                cosines = known @ vector
                best = int(cosines.argmax())
                score = float(np.clip(cosines[best], 0, 1))
                told = least_scores is None or score >= least_scores[_size(value.as_py())]
                found.append((names[best] if told else UNDETERMINED, score))
        languages, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Optimization copies a deterministic call into the filters on its result, and every text would be compared twice.
    return nearest.asNondeterministic()(text)


def identify_language(
    documents: DataFrame, prototypes: dict[str, np.ndarray], id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The nearest language of every whole text: (``id``, ``lang_pred``, ``score``). Other columns are ignored."""
    found = documents.select(F.col(id), nearest_language(text, prototypes).alias("_nearest"))
    return found.select(id, F.col("_nearest.lang").alias("lang_pred"), F.col("_nearest.score").alias("score"))
