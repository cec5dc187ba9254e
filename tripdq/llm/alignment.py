"""Align the tokens that two tokenizers give the same texts, and count which ids go together.

Both tokenizers cut a text into byte ranges. Where both end a token, a group ends; inside a group,
tokens whose ranges overlap are linked. Most of a text is one-to-one, so alignment skips along the
diagonal: the two arrays of token ends are compared at the current shift between their indexes, in
steps that double while they agree. Only where they differ are single tokens looked at, up to the
next common end, from where the shift that has changed is followed.

Neither tokenizer joins characters across a single space between visible ones. Texts are cut there,
and each block of texts encodes and aligns every distinct stretch only once.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdq.llm.arrays import LARGE_ROWS, staged, texts, utf8
from tripdq.llm.tokens import pieces_of

#: Bytes of text that are aligned together, and stretches that are encoded at a time.
CHUNK, AT_ONCE = 3 << 20, 5_000
#: Stretches whose ids a worker process gathers before it forgets older ones; about 300 bytes each.
KNOWN_STRETCHES = 100_000
#: Bytes of visible ASCII characters.
VISIBLE = (np.arange(256) > 32) & (np.arange(256) < 127)
#: The first byte of the letters U+00C0 to U+00FF in UTF-8.
LATIN = 0xC3


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1 characters
    stand for their own code, and those from U+0100 on for the other bytes in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(own))
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer A and a SentencePiece model B, the bytes behind each of their ids, and
    the ids of stretches that this process has met."""

    def __init__(self, tokenizer_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(tokenizer_file), SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True
        to_byte = byte_characters()
        entries = self.a.get_vocab()
        bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            bytes_a[i] = bytes(to_byte[c] for c in entry)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{piece_file} has pieces that reach over a space")
        self.entries_a, self.entries_b = pa.array(bytes_a, pa.large_binary()), pa.array(bytes_b, pa.large_binary())
        self.sizes_a, self.sizes_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (bytes_a, bytes_b))
        # What each id adds to the description of the groups: with ``closes``, it ends its side of a group.
        self.names = pa.array([f"{i}{end}" for size, ends in ((len(bytes_a), ",|"), (len(bytes_b), ",;")) for i in range(size) for end in ends], pa.large_binary())
        self.recent: dict[bytes, tuple[bytes, bytes]] = {}
        self.older: dict[bytes, tuple[bytes, bytes]] = {}

    def encode(self, stretches: list[bytes]) -> list[tuple[bytes, bytes]]:
        """The ids of A and B for each stretch, which starts with a space."""
        recent, older = self.recent, self.older
        known = [recent.get(s) or older.get(s) for s in stretches]
        places = [i for i, ids in enumerate(known) if ids is None]
        for start in range(0, len(places), AT_ONCE):
            fresh = places[start : start + AT_ONCE]
            words = [stretches[i].decode(errors="replace") for i in fresh]
            found_a = self.a.encode_batch_fast(words, add_special_tokens=False)
            found_b = self.b.encode([w[1:] for w in words], num_threads=1)  # B puts the space back
            for i, a, b in zip(fresh, found_a, found_b):
                known[i] = array("I", a.ids).tobytes(), array("I", b).tobytes()
        recent.update((s, ids) for s, ids in zip(stretches, known) if len(s) <= 64)
        if len(recent) > KNOWN_STRETCHES:  # stretches not met again until the next turn are forgotten
            self.recent, self.older = {}, recent
        return known


tokenizer_pair = lru_cache(maxsize=1)(TokenizerPair)


def irregular_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between tokens of groups that are not one-to-one: token of A, token of B, and whether the
    link is the last of its group. Both sequences of ascending ends must close with the same one."""
    a, b = ends_a.astype("<u8").tobytes(), ends_b.astype("<u8").tobytes()
    ends_a, ends_b = ends_a.tolist(), ends_b.tolist()
    left, right, last = [], [], []
    i = j = 0
    while i < len(ends_a):
        step = 1
        while i < len(ends_a) and a[8 * i : 8 * (i + step)] == b[8 * j : 8 * (j + step)]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1:
            step //= 2
            if a[8 * i : 8 * (i + step)] == b[8 * j : 8 * (j + step)]:
                i, j = i + step, j + step
        if i >= len(ends_a):
            break
        common = False
        while not common:
            x, y = ends_a[i], ends_b[j]
            common = x == y
            left.append(i)
            right.append(j)
            last.append(common)
            i += x <= y
            j += y <= x
    return np.array(left, np.int64), np.array(right, np.int64), np.array(last, bool)


def given_back(ids: np.ndarray, counts: np.ndarray, entries: pa.Array, stretches: pa.Array) -> np.ndarray:
    """Which stretches equal the joined bytes of their own ids, ``counts`` of them each."""
    data, places = utf8(entries.take(pa.array(ids)))
    wanted, starts = utf8(stretches)
    ends = places[np.concatenate([[0], np.cumsum(counts)])]
    same = np.diff(ends) == np.diff(starts)
    found, sizes = texts(data, ends).filter(pa.array(same)), np.diff(starts)[same]
    differs = utf8(found)[0] != wanted[np.repeat(same, np.diff(starts))]
    same[same] = np.bincount(np.repeat(np.arange(len(sizes)), sizes), differs, len(sizes)) == 0
    return same


class AlignedTexts:
    """The aligned tokens of a column of texts.

    ``words`` says which distinct stretch each stretch of the texts is, and ``starts`` where each
    text's stretches begin; ``whole`` tells which texts have tokens. Per distinct stretch there are
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links``. ``pairs`` has two linked ids, packed into one
    number, for every link of one stretch after the other.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, tokenizers: TokenizerPair):
        data, starts = utf8(column)
        data = np.insert(data, starts[:-1], 32)
        starts = starts + np.arange(len(starts))
        visible = VISIBLE[data]
        before, after = visible.copy(), visible | (data == LATIN)
        before[1:] |= data[:-1] == LATIN
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = (data[1:-1] == 32) & before[:-2] & after[2:]
        cut[starts] = True
        cuts = np.flatnonzero(cut)
        coded = texts(data, cuts).dictionary_encode()
        ids = tokenizers.encode(coded.dictionary.to_pylist())
        self.words = coded.indices.to_numpy().astype(np.int64)
        self.starts = np.searchsorted(cuts, starts)
        sides, good = [], np.ones(len(ids), bool)
        for side, entries in enumerate((tokenizers.entries_a, tokenizers.entries_b)):
            counts = np.fromiter((len(x[side]) for x in ids), np.int64, len(ids)) // 4
            sides.append((np.frombuffer(b"".join([x[side] for x in ids]), np.uint32).astype(np.int64), counts))
            good &= given_back(*sides[-1], entries, coded.dictionary)
        (a, self.n_a), (b, self.n_b) = ((flat[np.repeat(good, counts)], counts * good) for flat, counts in sides)
        # A text has tokens only if all of its stretches have.
        self.whole = np.diff(np.concatenate([[0], np.cumsum(~good[self.words])])[self.starts]) == 0

        left, right, last = irregular_links(np.cumsum(tokenizers.sizes_a[a]), np.cumsum(tokenizers.sizes_b[b]))
        closes_a, closes_b = np.ones(len(a), bool), np.ones(len(b), bool)
        closes_a[left] = closes_b[right] = False
        left, right = np.concatenate([np.flatnonzero(closes_a), left]), np.concatenate([np.flatnonzero(closes_b), right])
        closes_a[left[len(left) - len(last) :][last]] = closes_b[right[len(right) - len(last) :][last]] = True
        owner = np.repeat(np.arange(len(ids)), self.n_a)
        self.n_groups = np.bincount(owner[closes_a], minlength=len(ids))
        self.n_links = np.bincount(owner[left], minlength=len(ids))
        in_order = np.argsort(left, kind="stable")
        self.pairs = (a[left] * len(tokenizers.entries_b) + b[right])[in_order]

        # Tokens in the order in which they are described: A's of a group, then B's.
        end_a, end_b = (np.concatenate([[0], np.flatnonzero(x) + 1]) for x in (closes_a, closes_b))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + end_b[np.cumsum(closes_a) - closes_a]] = 2 * a + closes_a
        order[np.arange(len(b)) + end_a[np.cumsum(closes_b) - closes_b + 1]] = 2 * (len(tokenizers.entries_a) + b) + closes_b
        described, places = utf8(tokenizers.names.take(pa.array(order)))
        self.described = texts(described, places[np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])])

    def sums(self, per_stretch: np.ndarray) -> np.ndarray:
        """A number of each distinct stretch summed up over each text; 0 for texts without tokens."""
        return summed(per_stretch[self.words], self.starts) * self.whole

    def groups(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: decimal ids of A and B in order."""
        data, places = utf8(self.described.take(pa.array(self.words)))
        places, view = places[self.starts].tolist(), memoryview(data)
        return [bytes(view[x : y - 1]) if whole else b"" for x, y, whole in zip(places, places[1:], self.whole)]


def summed(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``values`` from each start to the next."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[starts])


def _chunks(batches, tokenizer_file: str, piece_file: str):
    """The rows of ``batches`` in parts of a few megabytes, each with its aligned texts."""
    for batch in batches:
        for part in pieces_of(batch, "text", CHUNK):
            yield part, AlignedTexts(part.column("text"), tokenizer_pair(tokenizer_file, piece_file))


def align_texts(docs: DataFrame, tokenizer_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's aligned tokens as text in ``groups``, such as ``a1,a2|b1;a3|b2,b3``.

    One row for each row of ``docs``: ``doc_id`` and ``groups``, which is empty for texts that are
    NULL, empty, or not given back byte for byte by both tokenizers.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))

    def run(batches):
        for part, found in _chunks(batches, tokenizer_file, piece_file):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([g.decode() for g in found.groups()], pa.string())], names=["doc_id", "groups"])

    return rows.mapInArrow(run, "doc_id long, groups string")


#: One row for each few megabytes of texts: the texts' own figures, which distinct stretch each of
#: their stretches is, each distinct stretch's links as places in ``pairs``, and the distinct pairs.
BLOCKS = ("part int, block int, texts array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string, n_stretches: long>>, "
          "stretches binary, n_links binary, links binary, pairs array<struct<pair: long, n: long>>")


def alignment_report(docs: DataFrame, tokenizer_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each text's tokens of A and B go together, judged by all texts.

    A pair of ids counts as often as tokens with these ids are linked in the whole table. Returns for
    every row ``doc_id``, its numbers of tokens ``n_a`` and ``n_b``, of groups and of links; ``n_best``,
    the links whose pair has the highest count of all pairs with the same id of B, ties included;
    ``count_sum``, the sum of the counts over its links; and the SHA-256 of its groups as
    ``align_texts`` describes them.

    Texts that are NULL, empty, or not given back byte for byte by both tokenizers have no tokens:
    zeros, and an empty digest. Repeated rows and rows that share an id are texts like any others,
    and an empty table gives no rows.

    Texts are aligned once, in blocks. A block sends each distinct pair with its count and gets the
    totals back, so that even a pair met in every text is one row for each block.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))

    def align(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for number, (rows, found) in enumerate(_chunks(batches, tokenizer_file, piece_file)):
            times = np.repeat(np.bincount(found.words[np.repeat(found.whole, np.diff(found.starts))], minlength=len(found.n_links)), found.n_links)
            pairs, links = np.unique(found.pairs, return_inverse=True)
            digests = [hashlib.sha256(g).hexdigest() if g else "" for g in found.groups()]
            figures = [found.sums(x) for x in (found.n_a, found.n_b, found.n_groups, found.n_links)]
            own = pa.StructArray.from_arrays([rows.column("doc_id"), *map(pa.array, figures), pa.array(digests, pa.string()), pa.array(np.diff(found.starts))],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_stretches"])
            counts = pa.StructArray.from_arrays([pa.array(pairs), pa.array(np.bincount(links, times, len(pairs)).astype(np.int64))], ["pair", "n"])
            packed = [pa.array([x.astype("<u4").tobytes()], pa.binary()) for x in (found.words, found.n_links, links)]
            one_row = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([number], pa.int32()), one_row(own), *packed, one_row(counts)],
                                             names=["part", "block", "texts", "stretches", "n_links", "links", "pairs"])

    def report(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        own = blocks["texts"].combine_chunks().flatten()
        get = lambda name: np.frombuffer(blocks[name][0].as_py(), "<u4").astype(np.int64)
        figures = pa.Table.from_struct_array(own)
        stretches, starts = get("stretches"), np.concatenate([[0], np.cumsum(figures["n_stretches"].to_numpy())])
        by_stretch, place = np.concatenate([[0], np.cumsum(get("n_links"))]), np.argsort(totals["pair"].to_numpy())
        for name in ("best", "total"):
            values = totals[name].to_numpy()[place][get("links")] if len(place) else np.zeros(0, np.int64)
            sums = summed(summed(values, by_stretch)[stretches], starts) * (figures["n_a"].to_numpy() > 0)
            figures = figures.append_column(name, pa.array(sums))
        return figures.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "best", "total", "groups_sha256"]).rename_columns(
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    blocks = staged(rows.mapInArrow(align, BLOCKS), "aligned-texts", **LARGE_ROWS)
    asked = blocks.select(F.col("part").alias("to_part"), F.col("block").alias("to_block"), F.inline("pairs"))
    totals = asked.groupBy("pair").agg(F.sum("n").alias("total"))
    ids_b = len(tokenizer_pair(tokenizer_file, piece_file).entries_b)
    id_b = F.col("pair") % ids_b
    # One row for each id of B.
    highest = F.broadcast(totals.groupBy(id_b.alias("id_b")).agg(F.max("total").alias("highest")))
    judged = totals.join(highest, id_b == F.col("id_b")).select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    answers = asked.drop("n").join(judged, "pair")
    return blocks.drop("pairs").groupBy("part", "block").cogroup(answers.groupBy("to_part", "to_block")).applyInArrow(
        report, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
