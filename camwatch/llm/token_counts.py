"""Token counts under a byte-level byte-pair vocabulary, without making the tokens."""

from __future__ import annotations

import heapq
import json

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies of this kind cut text before merging: English contractions,
# then letters, digits and other signs with at most one leading blank, then white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Pieces whose counts a task remembers before it starts afresh; about 100 MB.
REMEMBERED = 1_000_000


def load_vocabulary(path: str) -> tuple[dict[tuple[bytes, bytes], int], list[str]]:
    """Merge ranks by pair of byte strings, and the special strings, of a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # These files write each byte as a visible character: printable ones as themselves,
    # the others as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[bytes(byte[c] for c in left), bytes(byte[c] for c in right)] = rank
    return ranks, [t["content"] for t in spec["added_tokens"]]


def merged_length(piece: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """Symbols left of ``piece`` after merging: its bytes less one for each merge.

    A heap gives the adjacent pair of lowest rank, the leftmost among equals; a linked list
    joins it. Entries whose symbols have changed since they were pushed are passed over.
    """
    symbol = [piece[i:i + 1] for i in range(len(piece))]
    after = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))
    heap = []
    for i in range(len(piece) - 1):
        rank = ranks.get((symbol[i], symbol[i + 1]))
        if rank is not None:
            heap.append((rank, i))
    heapq.heapify(heap)
    left = len(piece)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if not symbol[i] or j >= len(piece) or ranks.get((symbol[i], symbol[j])) != rank:
            continue
        symbol[i] += symbol[j]
        symbol[j] = b""
        after[i] = after[j]
        left -= 1
        if after[i] < len(piece):
            before[after[i]] = i
            rank = ranks.get((symbol[i], symbol[after[i]]))
            if rank is not None:
                heapq.heappush(heap, (rank, i))
        if before[i] >= 0:
            rank = ranks.get((symbol[before[i]], symbol[i]))
            if rank is not None:
                heapq.heappush(heap, (rank, before[i]))
    return left


class _Lengths(dict):
    """Merged length of each piece seen so far."""

    def __init__(self, ranks):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> int:
        self[piece] = n = merged_length(piece.encode(), self.ranks)
        return n


def token_count(text: Column, ranks: dict[tuple[bytes, bytes], int], special: list[str]) -> Column:
    """Tokens of a text column; each special string in a text is one token. Null and empty texts have none."""
    lengths = None

    def count(texts: pa.Array) -> pa.Array:
        nonlocal lengths
        pieces = regex.compile(SPLIT).findall
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))).split if special else None
        out = []
        for value in texts:
            if lengths is None or len(lengths) > REMEMBERED:
                lengths = _Lengths(ranks)
            parts = cut(value.as_py() or "") if cut else [value.as_py() or ""]
            out.append(len(parts) - 1 + sum(sum(map(lengths.__getitem__, pieces(part))) for part in parts))
        return pa.array(out, pa.int64())

    return F.arrow_udf(count, "long")(text)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens), one row per input row.

    ``vocabulary`` is a byte-level tokenizer's JSON file, readable where the job is started.
    Begin, end and padding tokens are not counted. Null texts count as empty: no bytes, no tokens.
    """
    ranks, special = load_vocabulary(vocabulary)
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), ranks, special).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
