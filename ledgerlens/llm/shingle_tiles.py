"""Linking documents whose sets of word shingles are alike (Jaccard).

Two sets that differ in at most d shingles, each dealt into more than d parts by
the shingles' hashes, have at least one part in common: d differences can't
spoil them all.  So

1. each set is dealt into as many parts as its band of sizes needs, and parts
   that no other set has are forgotten;
2. a set that has fewer parts left than it must share with a partner has none.
   Of the others' parts the most common ones are left out, as many as leave one
   in common with each partner.  Documents with a part in common are candidates.
   A passage that many texts quote thus connects none that differ otherwise;
3. documents that candidates connect form clusters, usually of a few copies;
4. a cluster is compared in tiles by bands of size.  A hashed bitmap stands for
   each set; the bits in which two bitmaps differ bound the overlap from above,
   and only pairs that can still reach the likeness asked for have their
   sorted shingles intersected.

Nothing is sampled or capped: every pair that is alike enough is connected.
Documents with equal sets are compared once.  Shingles are counted by 64-bit
hashes; tiles intersect the upper 48 bits, which halves what is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.chunks import pack_near, pack_sorted, unpack_near, unpack_sorted
from ledgerlens.llm.links import components, in_tiles, local_components
from ledgerlens.llm.words import mix, run_hashes, word_hashes
from ledgerlens.session import materialize

#: Bands of set sizes: each begins at half as much again as the one before.
BANDS = np.unique(np.floor(1.5 ** np.arange(90)))
#: Packed keys of parts in ascending order, with the document and a small number for each.
_PARTS = pa.schema([("shard", pa.int64()), ("keys", pa.binary()), ("owners", pa.binary()), ("marks", pa.binary())])
_PARTS_SQL = "shard long, keys binary, owners binary, marks binary"


def shingle_sets(texts: pa.StringArray | pa.ChunkedArray, length: int) -> list[np.ndarray]:
    """The distinct shingles of ``length`` words of each text, as ascending hashes; A-Z count as a-z.

    A text with fewer words is one shingle; one without words has none.
    """
    words, first = word_hashes(texts, fold_case=True)
    runs, sets = run_hashes(words, length), []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= length:
            sets.append(np.unique(runs[a: b - length + 1]))
        else:
            sets.append(mix(run_hashes(words[a:b], b - a) + np.uint64(b - a)) if b > a else runs[:0])
    return sets


def bands_of(size: int, alike: tuple[int, int]) -> list[int]:
    """The bands in which a set of ``size`` meets others: that of the smaller set of each pair it may be in."""
    own = int(np.searchsorted(BANDS, size, side="right")) - 1
    lower = int(np.searchsorted(BANDS, -(-size * alike[0] // alike[1]), side="right")) - 1
    return list(range(lower, own + 1))


def most_apart(band: int, alike: tuple[int, int]) -> int:
    """Shingles that two sets of this band can differ in: (1 - t) / t of the smaller one."""
    return int(BANDS[band + 1] - 1) * (alike[1] - alike[0]) // alike[0]


def part_keys(own: np.ndarray, band: int, alike: tuple[int, int]) -> np.ndarray:
    """A key for each part of a set; sets with a part in common have a key in common.

    Empty parts are alike in sets that aren't.  A set with more filled parts than
    differences has a filled one in common with each partner, so only sets with
    fewer give keys for empty parts; some parts more than needed make those rare.
    A key is 40 bits of hash, then 8 that hold the band and whether the part is
    empty.  Keys that are equal by chance only add candidates.
    """
    apart = most_apart(band, alike)
    parts = apart + apart // 4 + 2
    place = (own % np.uint64(parts)).astype(np.int64)
    sums = np.zeros(parts, np.uint64)
    np.add.at(sums, place, mix(own))
    filled = np.bincount(place, minlength=parts) > 0
    keys = mix(sums + mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
    keys = keys >> np.uint64(16) & ~np.uint64(255) | np.uint64(2 * band) | (~filled).astype(np.uint64)
    return keys[filled] if filled.sum() > _own_apart(len(own), alike) else keys


def _own_apart(size: int, alike: tuple[int, int]) -> int:
    """Shingles that a set of ``size`` and a partner can differ in."""
    return size * (alike[1] - alike[0]) // alike[0]


def least_shared(size: int, keys: np.ndarray, alike: tuple[int, int]) -> int:
    """How many of its ``keys`` a set of ``size`` has in common with each partner at least: a difference spoils one filled part."""
    return max(1, int((keys & np.uint64(1) == 0).sum()) - _own_apart(size, alike))


def _sums(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """128 bits that are equal for equal sets."""
    return [(int(s.view(np.int64).sum()), int(mix(s).view(np.int64).sum())) for s in sets]


def _send(shard: np.ndarray, keys: np.ndarray, owners: np.ndarray, marks: np.ndarray) -> pa.Table:
    """Packed parts, one row for each shard that gets any."""
    order = np.lexsort((keys, shard))
    borders = np.flatnonzero(np.diff(shard[order], prepend=-1))
    rows = [{"shard": int(shard[own[0]]), "keys": pack_sorted(keys[own]), "owners": pack_near(owners[own]), "marks": marks[own].tobytes()}
            for own in np.split(order, borders[1:]) if len(own)]
    return pa.Table.from_pylist(rows, _PARTS)


def _receive(sent: pa.Table, mark: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, owners and marks of all rows that reached a shard."""
    return (np.concatenate([unpack_sorted(x.as_py()) for x in sent["keys"]]),
            np.concatenate([unpack_near(x.as_py()) for x in sent["owners"]]),
            np.concatenate([np.frombuffer(x.as_py(), mark) for x in sent["marks"]]))


def _shard_of(values: np.ndarray, shards: int) -> np.ndarray:
    return ((values >> np.uint64(8)) % np.uint64(shards)).astype(np.int64)


def _parts(batch: pa.RecordBatch, length: int, alike: tuple[int, int], shards: int) -> pa.Table:
    """The parts of each different set, on the way to their shards; marked with how many a partner has at least."""
    sets = shingle_sets(batch["text"], length)
    keys, owners, least, seen = [], [], [], set()
    known = [x for x in zip(batch["doc_id"].to_pylist(), _sums(sets), sets) if x[0] is not None and len(x[2])]
    for doc_id, same, own in sorted(known, key=lambda x: x[0]):  # the smallest id stands for equal sets
        if same in seen:
            continue
        seen.add(same)
        for band in bands_of(len(own), alike):
            keys.append(part_keys(own, band, alike))
            owners.append(np.full(len(keys[-1]), doc_id))
            least.append(np.full(len(keys[-1]), min(255, least_shared(len(own), keys[-1], alike)), np.uint8))
    if not keys:
        return _PARTS.empty_table()
    keys = np.concatenate(keys)
    return _send(_shard_of(keys, shards), keys, np.concatenate(owners), np.concatenate(least))


def _shared(sent: pa.Table, shards: int) -> pa.Table:
    """The parts that several sets have, on the way back to their owners; marked with how many have them, too."""
    keys, owners, least = _receive(sent, np.uint8)
    order = np.argsort(keys, kind="stable")
    keys, owners, least = keys[order], owners[order], least[order]
    borders = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
    times = np.diff([*borders, len(keys)])
    times = np.repeat(times, times)
    several = times > 1
    marks = least.astype(np.uint16) << 8 | np.minimum(times, 255).astype(np.uint16)
    return _send(_shard_of(mix(owners[several].view(np.uint64)), shards), keys[several], owners[several], marks[several])


def _rarest(sent: pa.Table, shards: int) -> pa.Table:
    """The rarest parts of each set, as many as must include one of each partner's."""
    keys, owners, marks = _receive(sent, np.uint16)
    band = keys & np.uint64(254)
    order = np.lexsort((keys, marks & 255, band, owners))
    keys, owners, band, least = keys[order], owners[order], band[order], marks[order] >> 8
    borders = np.flatnonzero((np.diff(owners, prepend=owners[:1] ^ 1) != 0) | (np.diff(band, prepend=band[:1]) != 0))
    count = np.diff([*borders, len(keys)])
    wanted = count - np.minimum.reduceat(least, borders) + 1
    kept = np.arange(len(keys)) - np.repeat(borders, count) < np.repeat(wanted, count)
    return _send(_shard_of(keys[kept], shards), keys[kept], owners[kept], np.zeros(kept.sum(), np.uint8))


def _meet(sent: pa.Table) -> pa.Table:
    """Distinct links from each owner of a part to its smallest owner."""
    keys, owners, _ = _receive(sent, np.uint8)
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    borders = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
    least = np.repeat(owners[borders], np.diff([*borders, len(keys)]))
    pairs = np.unique(np.stack([owners, least], 1)[owners != least], axis=0)
    return pa.table(dict(zip("ab", pairs.T.copy())))


def candidates(texts: DataFrame, length: int, alike: tuple[int, int]) -> DataFrame:
    """Links ``a``-``b`` that connect all documents (``doc_id`` and ``text``) that are alike, and few others."""
    shards = max(32, texts.count() // 8192)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                yield from _parts(batch.slice(at, 2048), length, alike, shards).to_batches()

    shared = texts.mapInArrow(parts, _PARTS_SQL).groupBy("shard").applyInArrow(lambda sent: _shared(sent, shards), _PARTS_SQL)
    rarest = shared.groupBy("shard").applyInArrow(lambda sent: _rarest(sent, shards), _PARTS_SQL)
    return rarest.groupBy("shard").applyInArrow(lambda sent: _meet(sent), "a long, b long")


def linked_in_tile(sets: list[np.ndarray], alike: tuple[int, int]) -> np.ndarray:
    """For each set the first one that links lead to, comparing only sets not connected yet."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    width = int(np.clip(2 * sizes.max(), 1024, 32768)).bit_length()  # twice the bits of the largest set or more, else all are set
    maps = np.zeros((n, (1 << width) // 64), np.uint64)
    for i, s in enumerate(sets):
        bits = np.zeros(1 << width, bool)
        bits[(s >> np.uint64(64 - width)).astype(np.int64)] = True
        maps[i] = np.packbits(bits).view(np.uint64)
    label = np.arange(n)
    for i in range(n - 1):
        rest = slice(i + 1, n)
        both = sizes[i] + sizes[rest]
        apart = np.bitwise_count(maps[i] ^ maps[rest]).sum(1, dtype=np.int64)
        most = np.minimum((both - apart) // 2, np.minimum(sizes[i], sizes[rest]))  # shingles in common
        for j in np.flatnonzero((alike[1] * most >= alike[0] * (both - most)) & (label[rest] != label[i])) + i + 1:
            if label[i] != label[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if alike[1] * common >= alike[0] * (sizes[i] + sizes[j] - common):
                    old, new = sorted((label[i], label[j]), reverse=True)
                    label[label == old] = new
    return label


def shingle_groups(docs: DataFrame, length: int = 5, alike: tuple[int, int] = (8, 10), tile_rows: int = 1024) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents are linked when their sets' intersection is at least
    ``alike[0] / alike[1]`` of the union; ``component_id`` is the smallest
    ``doc_id`` that links lead to, the document's own without any.  Null and
    empty texts have no shingles and no links.  Rows without a ``doc_id`` can't
    be linked and are left out.  Rows with one ``doc_id`` are each returned.
    Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], length)
            x, y = zip(*_sums(sets)) if sets else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in (map(len, sets), x, y))], ["doc_id", "n_shingles", "x", "y"])

    known = materialize(texts.mapInArrow(sizes, "doc_id long, n_shingles long, x long, y long").where("doc_id is not null"))
    # Stored, so that Spark can split the join where one text has very many copies.
    first = materialize(known.groupBy("n_shingles", "x", "y").agg(F.min("doc_id").alias("same")))
    sets = materialize(known.join(first, ["n_shingles", "x", "y"])
                       .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).otherwise(F.col("doc_id")).alias("same")))
    clusters = components(candidates(texts, length, alike))
    members = clusters.join(sets.where("doc_id = same").select("doc_id", "n_shingles").distinct(), F.col("id") == F.col("doc_id"))
    several = members.groupBy("component").count().where("count > 1").select("component")
    members = members.join(several, "component").select("doc_id", "component")

    def in_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [(c, b, d, pack_sorted(s >> np.uint64(16))) for c, d, s in zip(part["component"].to_pylist(), part["doc_id"].to_pylist(), shingle_sets(part["text"], length))
                        if len(s) for b in bands_of(len(s), alike)]
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["cluster", "band", "doc_id", "shingles"]),
                                                 pa.schema([("cluster", pa.int64()), ("band", pa.int32()), ("doc_id", pa.int64()), ("shingles", pa.binary())]))

    def compare(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        label = linked_in_tile([unpack_sorted(x.as_py()) << np.uint64(16) for x in tile["shingles"]], alike)
        return pa.table({"a": doc_ids, "b": doc_ids[label]})

    banded = texts.join(members, "doc_id").mapInArrow(in_bands, "cluster long, band int, doc_id long, shingles binary")
    tiles = in_tiles(banded, ["cluster", "band"], "doc_id", tile_rows)
    linked = components(tiles.groupBy("cluster", "band", "low", "high").applyInArrow(compare, "a long, b long"))
    return (sets.join(linked.toDF("same", "component_id"), "same", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "same").alias("component_id")))
