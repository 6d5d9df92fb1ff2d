"""Near-duplicate join: documents whose sets of five-word shingles have a
Jaccard similarity of at least 0.8, found with a token-group matrix.

The steps:

1. One pass over the texts gives each document the size and digest of its
   shingle set, a bit sketch and keys that similar sets very likely share.
   Documents with equal sets become one set.
2. Sets that share a key with a set of a similar sketch fall into one group
   of similar documents. Two sets at the threshold miss each other with a
   probability below 1e-8 (``KEYS`` and ``KEY_ROWS``), more similar ones
   with far less. Where a passage that many documents share fills over half
   of both, fewer keys tell them apart and the probability is higher.
3. Groups are dealt out in chunks of bounded size. In a chunk, a matrix keeps
   the union of each subgroup's shingles. A document's overlap with a union
   bounds its overlap with every member, so only subgroups that can hold a
   partner are opened and compared exactly. A few documents of a large group
   visit all its chunks and so tie most of it together; in a second pass, all
   documents outside the largest part tied so far visit every chunk.
4. Connected components of the exact links are the result.

Only small rows are shuffled for all documents; texts travel only for those
that share a group.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.arrays import constants, lower_word_hashes, mix, text_blocks, windows
from tally.llm.components import connected_components
from tally.llm.storage import stored

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
KEYS = 48
KEY_ROWS = 5
#: Sketch bits that may differ of KEYS * KEY_ROWS: six standard deviations
#: more than sets at the threshold differ in.
SKETCH_DIFFERENCE = 53
CHUNK_SHINGLES = 200_000
VISITORS = 16

_SKETCH_LONGS = -(-KEYS * KEY_ROWS // 64)


def _shingle_sets(texts: pa.ChunkedArray | pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield (first row, sorted distinct shingle hashes per text) by block."""
    for row, data, offsets in text_blocks(texts):
        hashes, begin = windows(*lower_word_hashes(data, offsets), SHINGLE_WORDS)
        yield row, [np.unique(hashes[a:b]) for a, b in zip(begin[:-1], begin[1:])]


def _digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest shingle of each non-empty set under KEYS * KEY_ROWS orders."""
    begin = np.cumsum([0] + [len(s) for s in sets[:-1]])
    words = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    drawn = constants(2 * KEYS * KEY_ROWS, 11).astype(np.uint32)
    out = np.empty((KEYS * KEY_ROWS, len(sets)), np.uint32)
    for i in range(KEYS * KEY_ROWS):
        out[i] = np.minimum.reduceat((words ^ drawn[2 * i]) * (drawn[2 * i + 1] | np.uint32(1)), begin)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, n_shingles, set_id, sketch, keys) of (doc_id, text)."""
    for batch in batches:
        for row, sets in _shingle_sets(batch.column("text")):
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = [None] * len(sets)
            sketch = [None] * len(sets)
            if full:
                low = _minima([sets[i] for i in full])
                parts = low.reshape(KEYS, KEY_ROWS, len(full)).astype(np.uint64)
                weight = constants(KEY_ROWS, 13)
                made = np.repeat(constants(KEYS, 17)[:, None], len(full), 1)
                for j in range(KEY_ROWS):
                    made = mix(made + parts[:, j] * weight[j])
                bits = np.zeros((_SKETCH_LONGS * 64, len(full)), np.uint8)
                bits[:len(low)] = mix(low.astype(np.uint64)) & np.uint64(1)
                packed = np.packbits(bits.T, axis=1).copy().view(np.int64)
                for at, i in enumerate(full):
                    keys[i] = made[:, at].astype(np.int64)
                    sketch[i] = packed[at]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(row, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array(sketch, pa.list_(pa.int64())),
                pa.array(keys, pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_id", "sketch", "keys"])


def _near_pairs(sets: DataFrame) -> DataFrame:
    """Links (a, b) from each set to a set of similar sketch that shares a
    key. Every key has a leader; sets unlike it get another leader in a
    second round. Sets unlike both are left to their other keys."""
    difference = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("lead.sketch")[i]))
                      for i in range(_SKETCH_LONGS)), F.lit(0))
    left = sets.select("set_id", "sketch", F.explode("keys").alias("key"))
    found = None
    for _ in range(2):
        lead = (left.groupBy("key").agg(F.min(F.struct("set_id", "sketch")).alias("lead"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
        met = stored(left.join(lead, "key").where("set_id != lead.set_id")
                     .withColumn("near", difference <= SKETCH_DIFFERENCE), "key-leaders")
        pairs = met.where("near").select(F.col("set_id").alias("a"), F.col("lead.set_id").alias("b")).distinct()
        found = pairs if found is None else found.union(pairs)
        left = met.where("not near").select("set_id", "sketch", "key")
    return found


def _open_groups(table: pa.Table) -> pa.Table:
    """Groups of sets tied by exact links within one chunk: a row for each
    set and the smallest of its group. Such stars join up in few passes,
    where the links themselves can form long chains.

    ``union`` is the token-group matrix, kept sparse: the shingles of each
    subgroup of linked sets; ``holders`` are the subgroups of each shingle.
    """
    sets = {}
    for _, block in _shingle_sets(table.column("text")):
        for s in block:
            if len(s):
                sets.setdefault(_digest(s), s)
    names = sorted(sets, key=lambda k: (len(sets[k]), k))
    members: list[list[int]] = []
    union: list[set[int]] = []
    holders: defaultdict[int, list[int]] = defaultdict(list)

    def hold(group: int, shingles: set[int]) -> None:
        for shingle in shingles - union[group]:
            holders[shingle].append(group)
        union[group] |= shingles

    for i, name in enumerate(names):
        own = set(sets[name].tolist())
        bound = Counter(chain.from_iterable(holders[s] for s in own if s in holders))
        joined = []
        for g in sorted(g for g, n in bound.items() if 100 * n >= SIMILAR_PERCENT * len(own)):
            for other in reversed(members[g]):
                shared = len(np.intersect1d(sets[name], sets[names[other]], assume_unique=True))
                if 100 * shared >= SIMILAR_PERCENT * (len(own) + len(sets[names[other]]) - shared):
                    joined.append(g)
                    break
        if joined:
            home = joined[0]
            for g in joined[1:]:
                members[home] += members[g]
                hold(home, union[g])
                members[g], union[g] = [], set()
        else:
            home = len(members)
            members.append([])
            union.append(set())
        members[home].append(i)
        hold(home, own)
    links = []
    for group in filter(None, members):
        low, *others = sorted(names[i] for i in group)
        links += [(other, low) for other in others]
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()),
                     "b": pa.array([b for _, b in links], pa.binary())})


def similar_documents(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents.

    Takes (doc_id, text) and ignores other columns. Words are runs of bytes
    other than ASCII white space with A-Z in lower case; a text of fewer than
    five words counts as one shingle. Returns a row per input row: doc_id,
    n_shingles and component_id, the smallest doc_id reachable over links of
    similarity 0.8 or more. A null, empty or blank text has no shingles and
    no partner. A row without doc_id gets a null component_id and links
    nothing; rows that repeat a doc_id are kept, each with its own text.
    """
    docs = docs.select("doc_id", "text")
    described = stored(docs.mapInArrow(
        _describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id binary, "
                   "sketch array<long>, keys array<long>"), "shingle-sets")
    sets = (described.where("set_id is not null and doc_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                 F.first("sketch").alias("sketch"), F.first("keys").alias("keys")))
    groups = connected_components(_near_pairs(sets)).select(F.col("node").alias("set_id"), F.col("component").alias("grp"))
    members = groups.join(sets.select("set_id", "first_id", "n_shingles"), "set_id")
    sizes = members.groupBy("grp").agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).alias("chunks"),
                                       F.ceil(F.count("*") / VISITORS).alias("every"))
    drawn = F.pmod(F.xxhash64("set_id", F.lit(1)), "every") == 0
    members = members.join(sizes, "grp").select(
        "set_id", "grp", "first_id", "n_shingles", "chunks", F.pmod(F.xxhash64("set_id"), "chunks").alias("chunk"),
        ((F.col("chunks") > 1) & drawn).alias("visits"))
    members = stored(docs.withColumnRenamed("doc_id", "first_id").join(members, "first_id"), "similar-groups")

    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    visitors = members.where("visits").select("grp", everywhere.alias("chunk"), "text")
    links = stored(_links(members.select("grp", "chunk", "text").union(visitors), "grp", "chunk"), "links-in-chunks")
    links = links.union(_links_between_parts(members, links))

    whole = connected_components(links).join(sets.select(F.col("set_id").alias("node"), "first_id"), "node")
    lowest = whole.groupBy("component").agg(F.min("first_id").alias("lowest"))
    whole = whole.join(lowest, "component").select(F.col("node").alias("set_id"), "lowest")
    ids = sets.select("set_id", "first_id").join(whole, "set_id", "left").select(
        "set_id", F.coalesce("lowest", "first_id").alias("component_id"))
    return described.select("doc_id", "n_shingles", "set_id").join(ids, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def _links(texts: DataFrame, *chunk: str) -> DataFrame:
    return texts.groupBy(*chunk).applyInArrow(_open_groups, "a binary, b binary").distinct()


def _links_between_parts(members: DataFrame, links: DataFrame) -> DataFrame:
    """Links across the chunks of a group between parts that no link ties
    together yet. All sets but those of the group's largest part meet every
    chunk, so any two sets of different parts are compared."""
    split = members.where("chunks > 1").select("set_id", "grp")
    parts = connected_components(links)
    split = split.join(parts, split.set_id == parts.node, "left").select(
        "set_id", "grp", F.coalesce("component", "set_id").alias("part"))
    largest = (split.groupBy("grp", "part").agg(F.count("*").alias("n"))
               .groupBy("grp").agg(F.max(F.struct("n", "part")).alias("largest")))
    strays = split.join(largest, "grp").where("part != largest.part").select("set_id", "grp")
    strays = members.join(strays, ["set_id", "grp"], "left_semi")
    deals = strays.groupBy("grp").agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).alias("deals"))
    strays = strays.join(deals, "grp").withColumn("deal", F.pmod(F.xxhash64("set_id", F.lit(2)), "deals"))
    each_chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    each_deal = F.explode(F.sequence(F.lit(0).cast("long"), F.col("deals") - 1))
    meeting = strays.select("grp", each_chunk.alias("chunk"), "deal", "text").union(
        members.join(deals, "grp").select("grp", "chunk", each_deal.alias("deal"), "text"))
    return _links(meeting, "grp", "chunk", "deal")


def remove_similar(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that have a near duplicate of smaller
    doc_id in their group, with all columns. Rows without doc_id stay."""
    others = similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
