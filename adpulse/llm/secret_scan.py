"""Finds credentials in texts: by their well-known forms, and by how little a compressor can do with them.

Three forms are matched exactly: assignments such as `password = ...`, access keys beginning with AKIA,
and long runs of hexadecimal digits. Beyond these, every long string in a sensitive context is measured:
the bytes it adds to the compressed text around it, with a compressor primed with common identifiers.
Names, paths and words shrink; generated keys don't, and are reported as `novel`. The context is what follows
a sensitive name, over line ends too, and the whole body of a private key block.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGNMENT = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")

#: A name that makes what follows worth measuring.
SENSITIVE = re.compile(r"(?i)passw|pwd|secret|token|api.?key|access.?key|private.?key|credential|bearer|authorization")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~.!-]{16,}")
#: The lines around a key block or another encoded block.
BLOCK_MARK = re.compile(r"-----(BEGIN|END) [A-Z0-9 ]+-----")
#: What may stand between the parts of a value that is written over several lines.
JOINT = re.compile(r"""[\s"'\\+,]*""")
#: Characters after a sensitive name in which a candidate may begin.
REACH = 60
#: Characters before a candidate that the compressor knows.
AROUND = 2000
#: Compressed bytes added per character from which a candidate counts as incompressible.
NOVELTY = 0.7

#: Words of code and configuration, which are not secrets however rare they are in the text around them.
IDENTIFIERS = """password username secret_access_key aws_access_key_id api_key api_secret client_id client_secret
access_token refresh_token token_type authorization bearer authentication credentials private_key public_key
connection_string database_url environment variable configuration settings parameters properties production
development staging example placeholder changeme your_password_here your_token_here default undefined function
return import export require const string integer boolean number object array document element request response
headers content_type application/json https://www.example.com/ http://localhost:8080/ /usr/local/bin /etc/ssl/certs
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 getElementById toString addEventListener"""


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False, write_checksum=False)


def novelty(before: str, candidate: str) -> float:
    """Compressed bytes that the candidate adds to the text before it, per character."""
    known, squeeze = before[-AROUND:].encode(), _compressor().compress
    return (len(squeeze(known + candidate.encode())) - len(squeeze(known))) / max(len(candidate), 1)


def _novel(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Incompressible strings in sensitive contexts, apart from those that overlap a span already taken."""
    marks = list(BLOCK_MARK.finditer(text))
    blocks = [(a.end(), b.start()) for a, b in pairwise(marks) if "PRIVATE KEY" in a[0] and (a[1], b[1]) == ("BEGIN", "END")]
    # Of the taken spans that start before a place, the farthest end; likewise the last block before a place.
    starts, ends, block_starts = [a for a, _ in taken], [*accumulate((b for _, b in taken), max)], [a for a, _ in blocks]
    found, done, last, origin = [], 0, None, 0
    m = CANDIDATE.search(text)
    for start, stop in sorted([*blocks, *((name.end(), name.end() + REACH) for name in SENSITIVE.finditer(text))]):
        while m:
            if m.start() < max(start, done):
                m = CANDIDATE.search(text, max(start, done))
                continue
            continued = last is not None and JOINT.fullmatch(text, last, m.start())
            if m.start() >= stop and not continued:
                break
            done = m.end()
            before = bisect_right(block_starts, m.start()) - 1
            block = blocks[before][0] if before >= 0 and m.start() < blocks[before][1] else None
            before = bisect_left(starts, m.end()) - 1
            free = before < 0 or ends[before] <= m.start()
            # Parts of one value are all measured against the text before it: random text makes more of it look cheap.
            origin = block if block is not None else origin if continued else m.start()
            # The last line of a key may be too short to hold a digit.
            mixed = block is not None or any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])
            if mixed and free and novelty(text[max(0, origin - AROUND) : origin], m[0]) >= NOVELTY:
                found.append((m.start(), 3, m.end()))
                last = m.end()
    return found


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of each span in characters, in order; none for null."""
    text = text or ""
    low = text.lower()
    found = [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    if any(x in low for x in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
    if any(x in low for x in ("passw", "pwd", "secret", "token", "key", "credential", "bearer", "authorization")):
        found += _novel(text, sorted((a, b) for a, _, b in found))
    return sorted(found)


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: n_assign, n_access, n_hex and n_novel spans; base_sha256; spans.

    spans lists kind:start:end, in characters with the end exclusive, by start and then kind, joined by
    commas; base_sha256 is the SHA-256 of the same list without novel spans. Without spans the list is
    empty. A null text counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[int]] = [[] for _ in KINDS]
            base, spans = [], []
            for value in batch.column(1):
                found = find_secrets(value.as_py())
                for kind, column in enumerate(counts):
                    column.append(sum(k == kind for _, k, _ in found))
                told = [(k, f"{KINDS[k]}:{a}:{b}") for a, k, b in found]
                base.append(hashlib.sha256(",".join(x for k, x in told if k < 3).encode()).hexdigest())
                spans.append(",".join(x for _, x in told))
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(base, pa.string()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [doc_id, *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    rows = docs.select(F.col(doc_id), F.col(text).cast("string").alias("_text"))
    schema = rows.select(doc_id).schema
    for kind in KINDS:
        schema = schema.add(f"n_{kind}", "long")
    return rows.mapInArrow(scan, schema.add("base_sha256", "string").add("spans", "string"))
