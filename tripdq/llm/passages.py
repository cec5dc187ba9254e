"""Remove passages that an earlier document, or an earlier place, already has.

Windows of consecutive words are compared across the whole corpus without sending every window:
consecutive windows that share a minimiser (the least fingerprint of a few words inside them)
travel together as one packed string to the minimiser's bucket. Equal windows have equal
minimisers, so each bucket can sort its windows and find the first of every kind on its own.
Strings whose minimiser occurs in one block only are never sent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tripdq.llm.arrays import ranges, staged, texts, utf8
from tripdq.llm.fingerprints import (
    QUERIES, answered, ask_blocks, blocks_of, covered, in_several_blocks, mixed, questions, range_hashes,
)

#: The bytes between words: space, and tab to carriage return.
GAPS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

STRINGS = "shard long, block long, doc_id long, place long, first long, words binary"
STRING_SCHEMA = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("first", pa.int64()), ("words", pa.binary())])
RANGES = "block long, first long, n long"
RANGE_SCHEMA = pa.schema([("block", pa.int64()), ("first", pa.int64()), ("n", pa.int64())])


def split_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of the texts starts and ends, and each text's first word (one more at the end)."""
    gap = GAPS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    before = np.concatenate([[True], gap[:-1]]) if len(data) else gap
    after = np.concatenate([gap[1:], [True]]) if len(data) else gap
    begins = np.flatnonzero(~gap & (before | edge[:-1]))
    ends = np.flatnonzero(~gap & (after | edge[1:])) + 1
    return begins, ends, np.searchsorted(begins, starts)


def in_order(table: pa.Table, id_col: str, text_col: str) -> pa.Table:
    """The documents of a block by id, missing ids first; equal ids by text."""
    keys = pa.table({"id": table[id_col], "text": table[text_col]})
    return table.take(pc.sort_indices(keys, [("id", "ascending"), ("text", "ascending")], null_placement="at_start"))


class Windows:
    """All windows of ``width`` consecutive words in some texts, by their first word."""

    def __init__(self, column: pa.ChunkedArray, width: int):
        self.data, self.starts = utf8(column)
        self.begins, self.ends, self.first = split_words(self.data, self.starts)
        self.words = range_hashes(self.data, self.begins, self.ends)
        sizes = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(sizes)), sizes)  # by word
        self.at = np.flatnonzero(np.arange(len(self.words)) + width <= self.first[1:][self.text_of]) if len(self.words) else self.begins
        self.hashes = range_hashes(self.words, self.at, self.at + width)
        self.width = width

    def new(self) -> np.ndarray:
        """For each window, whether it is the first of its kind here."""
        new = np.zeros(len(self.at), bool)
        new[np.unique(self.hashes, return_index=True)[1]] = True
        return new

    def minimisers(self, size: int) -> np.ndarray:
        """The least fingerprint of ``size`` words in each window."""
        if not len(self.at):
            return self.hashes
        low = self.words.copy()
        for i in range(1, size):
            low[:-i] += self.words[i:] * np.uint64(pow(0xD6E8FEB86659FD93, i, 2**64))
        low, span, want = mixed(low), 1, self.width - size + 1
        while 2 * span <= want:  # low[i] is the least of span values from i
            low[:-span] = np.minimum(low[:-span], low[span:])
            span *= 2
        # Least values lie close together; spread them again, as they choose the bucket.
        return mixed(np.minimum(low[self.at], low[self.at + want - span]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20, minimiser: int = 5) -> DataFrame:
    """Cut every word out of ``docs`` that a window seen earlier covers.

    A window is ``width`` consecutive words of one text; words are runs of bytes other than space
    and tab to carriage return. Earlier means a smaller id, or an earlier place in the same text;
    windows are judged on the input, not on what is left. Returns every row with its text cut and
    two more columns, ``n_words`` and ``n_removed`` (replacing any of that name). A text that loses
    nothing is returned as it is; in others each kept word brings the gap after it.

    NULL text has no words and stays NULL. Texts shorter than a window keep everything. Rows
    without an id come before all others; rows that share an id count as different texts, ordered
    by text. An empty table gives no rows.
    """
    added = ["n_words", "n_removed"]
    docs = docs.select(*[c for c in docs.columns if c not in added])
    blocks, shards = blocks_of(docs, id_col, text_col)

    def ask_minimisers(key, table: pa.Table, _) -> pa.Table:
        windows = Windows(in_order(table, id_col, text_col)[text_col], width)
        return questions(key[0].as_py(), np.unique(windows.minimisers(minimiser)[windows.new()]), shards, exact=False)

    def send_strings(key, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table, id_col, text_col)
        windows = Windows(table[text_col], width)
        new, least = windows.new(), windows.minimisers(minimiser)
        asked, which = np.unique(least[new], return_inverse=True)
        sent = np.zeros(len(new), bool)
        sent[new] = answered(answers, asked, shards)[which]
        at, least = windows.at[sent], least[sent]
        heads = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (least[1:] != least[:-1])])) if len(at) else at
        last = np.concatenate([heads[1:], [len(at)]]) - 1 if len(at) else at
        head, tail = at[heads], at[last] + width - 1
        text = windows.text_of[head]
        data = windows.data.tobytes()
        return pa.table([
            (least[heads] >> np.uint64(32)).astype(np.int64) * shards >> 32, np.full(len(head), key[0].as_py()),
            table[id_col].cast(pa.int64()).take(pa.array(text)), head - windows.first[text], head,
            pa.array([data[a:b] for a, b in zip(windows.begins[head].tolist(), windows.ends[tail].tolist())], pa.binary()),
        ], schema=STRING_SCHEMA)

    def later_windows(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("first", "ascending")])
        windows = Windows(table["words"], width)
        string = windows.text_of[windows.at]
        step = windows.at - windows.first[string]
        ids = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()[string]
        order = np.lexsort([table["place"].to_numpy()[string] + step, ids, windows.hashes])
        later = np.zeros(len(order), bool)
        later[order[1:]] = windows.hashes[order[1:]] == windows.hashes[order[:-1]]
        at, string, step = windows.at[later], string[later], step[later]
        heads = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(string) != 0)])) if len(at) else at
        return pa.table([table["block"].to_numpy()[string[heads]], table["first"].to_numpy()[string[heads]] + step[heads],
                         np.diff(np.append(heads, len(at)))], schema=RANGE_SCHEMA)

    schema = StructType([*docs.schema, *[StructField(c, LongType()) for c in added]])

    def cut(key, table: pa.Table, later: pa.Table) -> pa.Table:
        table = in_order(table, id_col, text_col).drop_columns(["__block"])
        windows = Windows(table[text_col], width)
        repeats = np.concatenate([windows.at[~windows.new()], ranges(later["first"].to_numpy(), later["n"].to_numpy())]).astype(np.int64)
        removed = covered(len(windows.words), repeats, width)
        lost = np.bincount(windows.text_of[removed], minlength=len(table))
        # A removed word takes the gap after it along, up to the next word or the end of the text.
        gone = np.zeros(len(windows.data), bool)
        if removed.any():
            upto = np.append(windows.begins[1:], len(windows.data))
            upto = np.minimum(upto, windows.starts[1:][windows.text_of])
            gone[ranges(windows.begins[removed], (upto - windows.begins)[removed])] = True
        before = np.concatenate([[0], np.cumsum(~gone)])
        left = texts(windows.data[~gone], before[windows.starts]).cast(pa.large_string())
        left = pc.if_else(table[text_col].is_null(), pa.scalar(None, pa.large_string()), left)
        at = table.schema.get_field_index(text_col)
        table = table.set_column(at, text_col, left.cast(table.schema.field(at).type))
        return table.append_column("n_words", pa.array(np.diff(windows.first))).append_column("n_removed", pa.array(lost))

    shared = staged(in_several_blocks(ask_blocks(blocks, None, ask_minimisers, QUERIES), exact=False), "minimisers")
    strings = ask_blocks(blocks, shared, send_strings, STRINGS)
    later = staged(strings.groupBy("shard").applyInArrow(later_windows, RANGES), "repeats")
    return ask_blocks(blocks, later, cut, schema)
