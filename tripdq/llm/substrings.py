"""Remove long byte strings that occur anywhere else in the corpus.

Comparing all suffixes of a corpus needs far more room than the corpus. A difference cover makes do
with a twelfth of them: among any COVER_PERIOD consecutive offsets, any two places have one at
which both lie in the cover. So every repeat shows at cover places:

1. Cover suffixes are ranked by their first bytes, as many as every long match must share at some
   cover place. Suffixes are split into buckets by fingerprint, and one bucket is sorted at a time.
2. Cover suffixes that share this rank are compared over the full length. Long repeats overlap
   themselves at cover places, so these matches already cover all of a repeat but its two ends.
3. Around those ends, each text marks the ranks of suffixes that could still add something.
4. Only suffixes near a rank that some text marked are compared, in the same buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripdq.llm.arrays import staged, texts, utf8
from tripdq.llm.fingerprints import QUERIES, answered, ask_blocks, blocks_of, covered, in_several_blocks, marked_anywhere, questions, range_hashes
from tripdq.llm.passages import in_order

#: Every difference modulo 133 is that of two of these numbers.
COVER_PERIOD = 133
COVER = np.array([0, 7, 8, 10, 24, 36, 68, 87, 93, 98, 102, 120])


#: The bit of a rank that says whether suffixes near it are still to be compared.
MARK = np.uint64(1)


class Suffixes:
    """The suffixes of a block's texts that are worth comparing, step by step."""

    def __init__(self, column: pa.ChunkedArray, width: int, shards: int):
        self.data, self.starts = utf8(column)
        self.width, self.shards = width, shards
        self.short = width - COVER_PERIOD + 1
        sizes = np.diff(self.starts)
        text = np.repeat(np.arange(len(sizes)), sizes)
        self.offset = np.arange(len(self.data)) - self.starts[text]
        self.left = self.starts[1:][text] - np.arange(len(self.data))  # bytes up to the end of the text
        in_cover = np.isin(np.arange(COVER_PERIOD), COVER)[self.offset % COVER_PERIOD]
        self.cover = np.flatnonzero(in_cover & (self.left >= self.short))

    def _asked(self, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values, which, counts = np.unique(range_hashes(self.data, places, places + width), return_inverse=True, return_counts=True)
        return values, which, counts

    def ask(self, answers: list[pa.Table]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct fingerprints to ask about after ``answers``, and the places known to repeat."""
        values, which, counts = self._asked(self.cover, self.short)
        if not answers:
            return values, self.cover[:0]
        shared = ((counts > 1) | answered(answers[0], values, self.shards))[which]
        ranked, ranks = self.cover[shared], values[which[shared]] & ~MARK

        full = ranked[self.left[ranked] >= self.width]
        values, which, counts = self._asked(full, self.width)
        if len(answers) == 1:
            return values, self.cover[:0]
        repeated = full[((counts > 1) | answered(answers[1], values, self.shards))[which]]

        # Suffixes that would still add something: mark the ranks at their cover places.
        bare = np.concatenate([[0], np.cumsum(~covered(len(self.data), repeated, self.width))])
        places = np.flatnonzero(self._near(ranked) & (self.left >= self.width))
        places = places[bare[places + self.width] > bare[places]]
        marked = np.unique(ranks[covered(len(self.data), places, COVER_PERIOD)[ranked]])
        values = np.unique(ranks)
        if len(answers) == 2:
            return values | np.isin(values, marked).astype(np.uint64), repeated
        wanted = ranked[answered(answers[2], values, self.shards)[np.searchsorted(values, ranks)]]
        places = np.flatnonzero(self._near(wanted) & (self.left >= self.width))
        values, which, counts = self._asked(places, self.width)
        if len(answers) == 3:
            return values, repeated
        found = places[((counts > 1) | answered(answers[3], values, self.shards))[which]]
        return values, np.concatenate([repeated, found])

    def _near(self, shared: np.ndarray) -> np.ndarray:
        """Places with one of ``shared`` among the COVER_PERIOD offsets from them on."""
        return covered(len(self.data) + COVER_PERIOD, shared, COVER_PERIOD)[COVER_PERIOD - 1 :][: len(self.data)]


def remove_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; matches never cross texts, may overlap, and are judged on the input, not
    on what is left. All copies go, the first one too. Returns for every row ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes, which can
    start or end inside a character).

    NULL text is empty; texts shorter than ``width`` keep everything; rows that share an id are
    judged like any others. An empty table gives no rows. ``width`` must exceed COVER_PERIOD.
    """
    if width <= COVER_PERIOD:
        raise ValueError(f"width must exceed {COVER_PERIOD}")
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    blocks, shards = blocks_of(docs, "doc_id", "text")

    def by_step(answers: pa.Table | None, n: int) -> list[pa.Table]:
        found = []
        for step in range(n):
            shard = pc.subtract(answers["shard"], step * shards)
            own = answers.set_column(answers.schema.get_field_index("shard"), "shard", shard)
            found.append(own.filter(pc.and_(pc.greater_equal(shard, 0), pc.less(shard, shards))))
        return found

    def ask(step: int):
        def run(key, table: pa.Table, answers: pa.Table | None) -> pa.Table:
            suffixes = Suffixes(in_order(table, "doc_id", "text")["text"], width, shards)
            values, _ = suffixes.ask(by_step(answers, step))
            return questions(key[0].as_py(), values, shards, exact=step > 0)

        return run

    def cut(key, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table, "doc_id", "text")
        suffixes = Suffixes(table["text"], width, shards)
        _, repeated = suffixes.ask(by_step(answers, 4))
        gone = covered(len(suffixes.data), repeated, width)
        heads = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
        heads |= gone & (suffixes.offset == 0)
        count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[suffixes.starts])
        before = np.concatenate([[0], np.cumsum(~gone)])
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(suffixes.starts), "n_removed": count(gone), "n_spans": count(heads),
                         "kept": texts(suffixes.data[~gone], before[suffixes.starts]).cast(pa.binary())})

    answers = None
    for step in range(4):
        asked = ask_blocks(blocks, answers, ask(step), QUERIES)
        # The steps' answers are told apart by their shard numbers.
        found = (marked_anywhere(asked) if step == 2 else in_several_blocks(asked, exact=step > 0)).selectExpr(f"shard + {step * shards} AS shard", "block", "found")
        found = staged(found, "suffix-ranks")
        answers = found if answers is None else answers.unionByName(found)
    return ask_blocks(blocks, answers, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
