"""License scans: documents that state or carry a licence, found by MinHash bands over text windows.

Texts and licence wordings are compared as sets of five-word shingles. A wording
with up to S shingles is looked for in windows of 2 S shingles that start every S,
so each place where it can stand lies whole in one window. Such a window has a
Jaccard similarity of at least `CONTAINMENT` / 4 to the wording, and the number of
bands follows from that and the wanted probability of a collision. A collision
only proposes a wording: a match holds at least `CONTAINMENT` of its shingles.
Wordings of different licences can differ in one word. Where they match the same
shingles, the one with the highest containment counts, then the longest. Matches of
one licence that share shingles are one place.

Wordings of fewer than five words, such as a short tag, must occur word for word, outside
the places of longer ones. Null and empty texts hold no licence. A column that is already
named like the result is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brand_affinity.llm.license_texts import LICENSE_TEXTS
from brand_affinity.llm.tables import short_batches
from brand_affinity.llm.text_arrays import RangeHash, Words, find_words, mix, shingles, slices, text_buffers

SIZE = 5
CONTAINMENT = 0.8
FOUND = 0.999  # probability that a window with a whole wording collides with it
MATCHES = "array<struct<license:string,first_word:bigint,n_words:bigint,containment:double>>"


def bands_for(found: float, similarity: float) -> int:
    """Bands of one row each after which sets of this similarity have collided with the wanted probability."""
    return ceil(log(1 - found) / log(1 - similarity))


@dataclass
class _Class:
    """Wordings of similar length: their shingles, and for each band the sorted least hashes with their wording."""

    width: int
    wordings: list[int]
    tables: list[tuple[np.ndarray, np.ndarray]]


class Wordings:
    def __init__(self, texts: Sequence[tuple[str, str]], hashed: RangeHash):
        every = find_words(*text_buffers(pa.array([t for _, t in texts], pa.string())), hashed)
        sizes = np.diff(every.offsets)
        self.runs: list[tuple[int, dict[int, str]]] = []  # short wordings by their number of words, longest first
        for size in range(SIZE - 1, 0, -1):
            own, bounds = shingles(every, size, hashed)
            self.runs.append((size, {int(own[bounds[k]]): texts[k][0] for k in np.flatnonzero(sizes == size)}))
        texts = [t for t, n in zip(texts, sizes) if n >= SIZE]
        self.names = [name for name, _ in texts]
        own, bounds = shingles(find_words(*text_buffers(pa.array([t for _, t in texts], pa.string())), hashed), SIZE, hashed)
        self.sets = [np.unique(own[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        seeds = mix(np.arange(1, 2 * bands_for(FOUND, CONTAINMENT / 4) + 1, dtype=np.uint64))
        self.orders = list(zip(seeds[::2], seeds[1::2] | np.uint64(1)))
        self.classes: list[_Class] = []
        widths = [1 << (len(s) - 1).bit_length() for s in self.sets]
        for width in sorted(set(widths)):
            of = np.array([k for k, w in enumerate(widths) if w == width])
            tables = []
            for a, b in self.orders:
                least = np.array([((self.sets[k] ^ a) * b).min() for k in of])
                order = np.argsort(least)
                tables.append((least[order], of[order]))
            self.classes.append(_Class(width, of.tolist(), tables))

    def proposals(self, sets: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int, int]]:
        """(first shingle, end, wording) of each window that collides with a wording."""
        found: set[tuple[int, int, int]] = set()
        n = np.diff(bounds)
        for c in self.classes:
            blocks = -(-n // c.width)
            doc = np.repeat(np.arange(len(n)), blocks)
            if not len(doc):
                continue
            starts = bounds[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * c.width
            ends = np.minimum(starts + 2 * c.width, bounds[doc + 1])
            alone = np.append(doc[1:] != doc[:-1], True)
            for (a, b), (least, of) in zip(self.orders, c.tables):
                one = np.minimum.reduceat((sets ^ a) * b, starts)
                two = np.where(alone, one, np.minimum(one, np.append(one[1:], one[-1])))
                few = np.zeros(65536, bool)
                few[(least >> np.uint64(40)).astype(np.int64) & 65535] = True
                some = np.flatnonzero(few[(two >> np.uint64(40)).astype(np.int64) & 65535])
                low, high = np.searchsorted(least, two[some]), np.searchsorted(least, two[some], "right")
                for w, x, y in zip(some[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                    found.update((int(starts[w]), int(ends[w]), int(k)) for k in of[x:y])
        return found

    def matches(self, sets: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, str, int, int, float]]:
        """(text, licence, first word, number of words, containment), each place once."""
        found: dict[int, list[tuple[float, int, np.ndarray]]] = {}
        for start, end, k in self.proposals(sets, bounds):
            at = start + np.flatnonzero(np.isin(sets[start:end], self.sets[k]))
            share = len(np.unique(sets[at])) / len(self.sets[k])
            if share >= CONTAINMENT:
                doc = int(np.searchsorted(bounds, start, "right")) - 1
                found.setdefault(doc, []).append((share, k, at))
        for doc, places in sorted(found.items()):
            places.sort(key=lambda p: (-p[0], -len(self.sets[p[1]]), p[1], p[2][0]))
            taken: dict[int, int] = {}  # shingle: its match in `kept`
            kept: list[tuple[str, int, int, float]] = []
            for share, k, at in places:
                name = self.names[k]
                free = [i for i in at.tolist() if i not in taken or kept[taken[i]][0] == name]
                if len(np.unique(sets[free])) < CONTAINMENT * len(self.sets[k]):
                    continue  # another licence's wording fits this place better
                same = next((taken[i] for i in free if i in taken), len(kept))
                if same == len(kept):
                    kept.append((name, free[0], free[-1], share))
                else:
                    _, first, last, best = kept[same]
                    kept[same] = (name, min(first, free[0]), max(last, free[-1]), max(best, share))
                taken.update((i, same) for i in free if i not in taken)
            for name, first, last, share in sorted(kept):
                yield doc, name, first - int(bounds[doc]), last - first + SIZE, share

    def short_matches(self, words: Words, hashed: RangeHash, found: Sequence[tuple[int, str, int, int, float]]) -> Iterator[tuple[int, str, int, int, float]]:
        """The same for short wordings, where neither `found` nor a longer one has the place."""
        taken = {(doc, i) for doc, _, first, n, _ in found for i in range(first, first + n)}
        for size, names in self.runs:
            if names:
                own, bounds = shingles(words, size, hashed)
                at = np.flatnonzero(np.isin(own, np.array(list(names), np.uint64)))
                for i, doc in zip(at.tolist(), (np.searchsorted(bounds, at, "right") - 1).tolist()):
                    place = [(doc, i - int(bounds[doc]) + k) for k in range(size)]
                    if taken.isdisjoint(place):
                        taken.update(place)
                        yield doc, names[int(own[i])], place[0][1], size, 1.0


def find_licenses(documents: DataFrame, text_col: str = "text", wordings: Sequence[tuple[str, str]] = LICENSE_TEXTS, into: str = "licenses") -> DataFrame:
    """`documents` with an array of the licences each whole text states, and where: licence, first word (from 0), words, containment."""

    @F.arrow_udf(MATCHES)
    def scan(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashed = RangeHash()
        known = Wordings(wordings, hashed)
        kind = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("containment", pa.float64())]))
        for texts in parts:
            raw, offsets = text_buffers(texts)
            rows: list[list[dict]] = [[] for _ in range(len(texts))]
            for i, j in slices(offsets):
                words = find_words(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], hashed)
                found = list(known.matches(*shingles(words, SIZE, hashed)))
                for doc, name, first, length, share in sorted([*found, *known.short_matches(words, hashed, found)]):
                    rows[i + doc].append({"license": name, "first_word": first, "n_words": length, "containment": share})
            yield pa.array(rows, kind)

    return short_batches(documents).withColumn(into, scan.asNondeterministic()(F.col(text_col)))
