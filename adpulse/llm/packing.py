"""Packs tokenized documents into sequences of a fixed length, in as few of them as it can.

How many documents there are of each length says everything about the instance, and that is a short table
whatever the corpus. On it, a dominance reduction after Martello and Toth first fixes small sets that some
best packing is sure to contain; the rest goes by best fit, the longest first. The outcome is a list of
patterns with the number of sequences to fill by each. Documents are then numbered within their length
on the executors, and the number says which sequence and offset a document gets.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.encoding import default_tokenizer, encoder

CAPACITY = 2048

#: The id that ends each document.
END = 0

#: Pieces of one length numbered by one task.
MAX_NUMBERED = 100_000

Pattern = tuple[int, ...]


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Fix sets that dominate all others holding their longest piece, and take their pieces out of `counts`.

    A piece and the longest one that fits beside it dominate if they fill the sequence, or if no two pieces
    would fit instead. A piece beside which nothing fits stays alone.
    """
    fixed, changed = [], True
    while changed:
        changed = False
        for size in sorted(counts, reverse=True):
            while counts[size]:
                room = capacity - size
                others = sorted(s for s, n in counts.items() if s <= room and n > (s == size))
                if not others:
                    fixed.append(((size,), counts[size]))
                    counts[size] = 0
                    break
                mate, least = others[-1], others[0]
                second = least if counts[least] - (least == size) > 1 else others[1] if len(others) > 1 else capacity
                if mate != room and least + second <= room:
                    break
                n = counts[size] // 2 if mate == size else min(counts[size], counts[mate])
                fixed.append(((size, mate), n))
                counts[size] -= n
                counts[mate] -= n
                changed = True
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Put each piece, the longest first, where it leaves the least room; equal sequences are filled together."""
    open_: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = min((r for r, groups in open_.items() if r >= size and groups), default=capacity)
            pattern, n = open_[room].pop() if open_[room] else ((), left)
            each = min(room // size, left)
            used = min(n, left // each)
            if n > used and pattern:
                open_[room].append((pattern, n - used))
            open_[room - each * size].append((pattern + (size,) * each, used))
            left -= each * used
    return [group for groups in open_.values() for group in groups]


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Pattern, int]]:
    """Patterns of lengths that fit into a sequence, and how many sequences to fill by each."""
    left = defaultdict(int, counts)
    fixed = reduce_by_dominance(left, capacity)
    return fixed + best_fit({s: n for s, n in left.items() if n}, capacity)


def cut_documents(docs: DataFrame, doc_id: str, text: str, capacity: int, tokenizer: str) -> DataFrame:
    """Encode each document, end it with END, and cut it from its end into pieces of at most `capacity` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer).ids
        for batch in batches:
            rows, pieces = [], []
            for row, value in enumerate(batch.column(1)):
                ids = ids_of(value.as_py()).tobytes() + END.to_bytes(4, "little")
                total, start = len(ids) // 4, 0
                length = total % capacity or capacity
                while start < total:
                    rows.append(row)
                    pieces.append((-(-start // capacity), start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start, length = start + length, capacity
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, kind) for c, kind in zip(zip(*pieces, strict=True) if pieces else [()] * 4, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], [doc_id, "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(doc_id), F.col(text).cast("string").alias("_text"))
    schema = rows.select(doc_id).schema
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids_crc32", "long")):
        schema = schema.add(name, kind)
    return rows.mapInArrow(cut, schema)


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: the document's id, piece from 0, start, length, ids_crc32, sequence_id and offset.

    Only documents longer than a sequence are cut, and only their first piece is shorter than one. A null
    text counts as empty: its only id is END. Rows with the same id are packed each.
    """
    pieces = cut_documents(docs, doc_id, text, capacity, tokenizer or default_tokenizer()).checkpoint()  # encoded once
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows

    slots, taken, sequence = [], defaultdict(int), 0
    for pattern, n in plan(counts, capacity):
        offset = 0
        for size in pattern:
            slots.append((size, taken[size], taken[size] + n, sequence, offset))
            taken[size] += n
            offset += size
        sequence += n
    slots = docs.sparkSession.createDataFrame(slots, "length long, _from long, _upto long, _sequence long, offset long")

    # Many pieces of one length are numbered in parts, each going on where the one before it ends.
    parts = F.create_map(*[F.lit(x) for size, n in counts.items() if n > MAX_NUMBERED for x in (size, -(-n // MAX_NUMBERED))]) if max(counts.values(), default=0) > MAX_NUMBERED else F.create_map(F.lit(0), F.lit(1))
    part = F.pmod(F.xxhash64(doc_id, "piece"), F.coalesce(F.try_element_at(parts, "length"), F.lit(1)).cast("long"))
    pieces = pieces.withColumn("_part", part)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "_part").count().select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy(doc_id, "piece", "ids_crc32")) - 1
    numbered = pieces.withColumn("_number", number).join(sizes, ["length", "_part"]).withColumn("_number", F.col("_number") + F.col("_before"))
    placed = numbered.join(slots, "length").where("_number >= _from AND _number < _upto")
    return placed.select(doc_id, "piece", "start", "length", "ids_crc32", (F.col("_sequence") + F.col("_number") - F.col("_from")).alias("sequence_id"), "offset")
