"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents become token ids, and only those longer than a sequence are cut.  The pieces
are dealt by hash into groups of some hundred sequences, and each group is packed by bin
completion: the largest piece left opens a sequence, the fillings around it are tried
from the least waste up, and a branch ends when its waste proves that it cannot beat the
best packing so far, which best-fit decreasing supplies at the start.  A group ends up at
its lower bound or one above, whatever the number of groups.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from chirpline.llm.text import documents, words_of
from chirpline.session import keep_table

SEQUENCE = 4096
END_ID = 1
#: Sequences that one task fills together, and branches that it may try beyond the first descent.
GROUP_SEQUENCES = 400
EFFORT = 2000


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


#: Ids of words seen by this worker, as little-endian 32-bit numbers, and the most words kept (about 80 MB).
_IDS: dict[bytes, bytes] = {}
MOST_WORDS = 400_000


def token_ids(texts: Iterable[str], path: str) -> Iterator[bytes]:
    """Ids of each text as little-endian unsigned 32-bit numbers, for tokenizers that drop white space and case."""
    tokenizer = _tokenizer(path)
    special = [token.content.lower() for token in tokenizer.get_added_tokens_decoder().values()]
    for text in texts:
        lower = text.lower()
        if any(name in lower for name in special):
            # The names of special tokens count as such, but only in their exact case.
            yield np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            continue
        found = words_of(text)
        new = {w for w in found if w not in _IDS}
        if len(_IDS) + 2 * len(new) > MOST_WORDS:
            _IDS.clear()
            new = set(found)
        # A mark after a letter is a token of its own, so "word," needs no more than "word" and ",".
        ended = {w for w in new if w[-1:] in b".," and w[-2:-1].isalpha()}
        parts = [w for w in {b".", b",", *(w[:-1] for w in ended), *(new - ended)} if w not in _IDS]
        encoded = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in parts], add_special_tokens=False)
        for word, e in zip(parts, encoded):
            _IDS[word] = np.array(e.ids, "<u4").tobytes()
        for word in ended:
            _IDS[word] = _IDS[word[:-1]] + _IDS[word[-1:]]
        yield b"".join(map(_IDS.__getitem__, found))


def _pieces(path: str, sequence: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            # One text at a time leaves Arrow's memory.
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), token_ids(texts, path)):
                ids += end_id.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[at:at + 4 * sequence]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))], ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each length goes where it leaves the least room."""
    bins, room = [], []
    for length in sorted(lengths, reverse=True):
        at = bisect_right(room, (length - 1, len(bins)))
        left, number = room.pop(at) if at < len(room) else (capacity, len(bins))
        if number == len(bins):
            bins.append([])
        bins[number].append(length)
        insort(room, (left - length, number))
    return bins


def _fillings(lengths: list[int], room: int) -> list[tuple[int, tuple[int, ...]]]:
    """Up to eight fillings of ``room`` from sorted ``lengths`` with their waste, least waste first.

    Each is maximal: after its first length it takes the largest that still fits, again
    and again.  Fillings of fewer pieces come first at equal waste, since one large piece
    dominates small ones of the same sum.
    """
    found, last = {}, None
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        if lengths[at] == last:
            continue
        last = lengths[at]
        chosen, left, top = [last], room - last, at
        while left and (top := min(top, bisect_right(lengths, left))):
            top -= 1
            chosen.append(lengths[top])
            left -= lengths[top]
        found[tuple(chosen)] = left
        if not left or len(found) == 64:
            break
    return sorted(((w, f) for f, w in found.items()), key=lambda x: (x[0], len(x[1])))[:8] or [(room, ())]


def bin_completion(lengths: list[int], capacity: int, effort: int = EFFORT) -> list[list[int]]:
    """Pack ``lengths`` into few bins of ``capacity``; the result lists the lengths in each bin."""
    best = _best_fit(lengths, capacity)
    total = sum(lengths)
    bound = -(-total // capacity)
    rest = sorted(lengths)
    # Each level holds the lengths left, the waste so far, the bin chosen and the fillings not yet tried.
    stack: list[tuple[list[int], int, list[int], list]] = []
    waste, steps = 0, 0
    while len(best) > bound and steps < effort + len(best):
        steps += 1
        if rest:
            first, room = rest[-1], capacity - rest[-1]
            stack.append((rest[:-1], waste, [first], _fillings(rest[:-1], room)[::-1]))
        else:
            best = [level[2] for level in stack]
        while stack:
            left, before, chosen, options = stack.pop()
            allowed = (len(best) - 1) * capacity - total
            if options and before + options[-1][0] <= allowed:
                lost, filling = options.pop()
                rest = left.copy()
                for length in filling:
                    del rest[bisect_right(rest, length) - 1]
                stack.append((left, before, [chosen[0], *filling], options))
                waste = before + lost
                break
        else:
            break
    return best


def _pack_group(sequence: int):
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        rows: dict[int, list[int]] = {}
        for row, length in enumerate(pieces["length"]):
            rows.setdefault(length, []).append(row)
        number, offset = [0] * len(pieces), [0] * len(pieces)
        for n, chosen in enumerate(bin_completion(pieces["length"].tolist(), sequence)):
            at = 0
            for length in chosen:
                row = rows[length].pop()
                number[row], offset[row] = (key[0] << 32) + n, at
                at += length
        return pieces.drop(columns="part").assign(sequence_id=number, offset=offset)
    return run


def pack(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Pack whole texts into sequences of at most ``sequence`` tokens.

    ``docs`` has ``doc_id``, a long, and ``text``; ``tokenizer`` is the file of a tokenizer that drops
    white space and case and separates letters from marks.  Every text, also an empty or null one, ends with ``end_id``.  The result
    has a row per piece: where it lies in its document (``start``, ``length``), the CRC-32
    of its ids, and its place in a sequence (``sequence_id``, ``offset``).  Repeated rows are
    packed as often as they occur.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = keep_table(docs.mapInArrow(_pieces(tokenizer, sequence, end_id), schema))
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = -(-total // (sequence * GROUP_SEQUENCES)) or 1
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(
        _pack_group(sequence), schema + ", sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))
