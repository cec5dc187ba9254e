"""Keep documents that read like trusted text, by the perplexity of a Kneser-Ney n-gram model.

A few toxic words vanish in the mean over a long text. So a second model learns from toxic text, and
each document is also judged by the short stretch that this model explains best against the first.

A model predicts each byte from the three before it. Its counts stay in tables, which grow with the
text that they come from. Texts are stored in blocks and never shuffled: the distinct n-grams of all
blocks are joined to the counts, and each block gets back the probabilities of its own. Counts and
discounts come from four fifths of the trusted text and thresholds from the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tripdq.llm.arrays import LARGE_ROWS, rows_with_ids, staged, utf8
from tripdq.llm.fingerprints import MOST_BUCKETS
from tripdq.llm.tokens import pieces_of
from tripdq.session import fresh_folder

SYMBOLS, ORDER = 256, 4
#: What stands before a text: a byte that UTF-8 never has.
START = 0xFF
#: Bytes of a stretch: a few words.
STRETCH = 24
#: One in so many trusted texts is kept from the model and sets the thresholds.
HELD_OUT = 5
#: Bytes of text that are counted or scored at a time; each takes about 40 bytes of working memory.
CHUNK = 1 << 20
#: Bytes of text in a stored block; larger blocks ask for fewer n-grams in all.
BLOCK_BYTES = 16 << 20


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of the texts, and where each text starts."""
    data, starts = utf8(column)
    pad = ORDER - 1
    symbols = np.insert(data, np.repeat(starts[:-1], pad), START).astype(np.int64)
    codes = np.zeros(len(symbols), np.int64)
    for back in range(ORDER):
        codes[back:] |= symbols[: len(symbols) - back] << (8 * back)
    own = np.ones(len(symbols), bool)
    own[(starts[:-1] + pad * np.arange(len(starts) - 1))[:, None] + np.arange(pad)] = False
    return codes[own], starts


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the one text column: ``gram`` and ``n``."""

    def count(batches):
        for batch in batches:
            for part in pieces_of(batch, "text", CHUNK):
                found = pa.array(grams(part.column("text"))[0]).value_counts()
                yield pa.RecordBatch.from_arrays(found.flatten(), names=["gram", "n"])

    return texts.toDF("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame) -> list[DataFrame]:
    """What follows each context, in one table for each length of n-grams from 1 to ORDER.

    Interpolated modified Kneser-Ney: the longest n-grams use their counts, shorter ones the number
    of different symbols seen before them; at the start of a text nothing else can stand before, so
    counts serve there too. A row has the ``context``, the share of each symbol that
    was seen after it (``shares``), and the ``rest``, which the next shorter context deals out.
    """
    levels = [staged(counts, "grams")]
    for order in range(ORDER - 1, 0, -1):
        shorter = levels[-1].groupBy((F.col("gram") % SYMBOLS**order).alias("gram")).agg(F.count("*").alias("before"), F.sum("n").alias("n"))
        at_start = F.shiftright("gram", 8 * (order - 1)) == START
        levels.append(staged(shorter.select("gram", F.when(at_start, F.col("n")).otherwise(F.col("before")).alias("n")), "grams"))
    tables = []
    for level in reversed(levels):
        seen = level.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
        y = seen[0] / max(seen[0] + 2 * seen[1], 1)
        # Where counts of counts are missing, as in tiny corpora, the usual middle values serve.
        discounts = [min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0.1), k) if seen[k - 1] and seen[k] and y else 0.5 * k for k in (1, 2, 3)]
        discount = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
        rows = level.select(F.shiftright("gram", 8).alias("context"), (F.col("gram") % SYMBOLS).alias("symbol"), "n", discount.alias("less"))
        following = rows.groupBy("context").agg(
            F.sum("n").alias("total"), F.sum("less").alias("spare"), F.map_from_entries(F.collect_list(F.struct("symbol", F.col("n") - F.col("less")))).alias("seen"))
        tables.append(staged(following.select(
            "context", F.transform_values("seen", lambda _, n: n / F.col("total")).alias("shares"), (F.col("spare") / F.col("total")).alias("rest")), "model"))
    return tables


def add_logarithms(asked: DataFrame, model: list[DataFrame], name: str) -> DataFrame:
    """Add the natural logarithm of the probability of each ``gram``'s last symbol after the others."""
    asked = asked.withColumn(name, F.lit(1 / SYMBOLS))
    for order, table in enumerate(model):
        found = asked.join(table, F.shiftright("gram", 8) % SYMBOLS**order == table["context"], "left")
        share = F.coalesce(F.try_element_at("shares", F.col("gram") % SYMBOLS), F.lit(0.0))
        asked = found.select(*[asked[c] for c in asked.columns if c != name], (share + F.coalesce("rest", F.lit(1.0)) * asked[name]).alias(name))
    return asked.withColumn(name, F.log(name))


def worst_stretches(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The greatest mean of STRETCH values in a row in each text; before its start they count as 0."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    means = np.zeros(len(values), np.float32)
    if len(values) >= STRETCH:
        np.subtract(sums[STRETCH:], sums[:-STRETCH], out=means[STRETCH - 1 :], casting="same_kind")
    full = np.flatnonzero(np.diff(starts))
    first = starts[full][:, None] + np.arange(STRETCH - 1)
    inside = first < starts[full + 1][:, None]
    means[first[inside]] = (sums[np.minimum(first + 1, len(values))] - sums[starts[full]][:, None])[inside]
    worst = np.zeros(len(starts) - 1)
    if len(full):
        worst[full] = np.maximum.reduceat(means, starts[full]) / STRETCH
    return worst


def gram_blocks(docs: DataFrame, text_col: str) -> DataFrame:
    """Store ``docs`` as blocks of about BLOCK_BYTES of text, each one row: its ``rows``, and the
    distinct n-grams of their texts in ascending order (``grams``).

    The blocks are bucketed by ``block`` as they are written, without a shuffle.
    """

    def pack(batches):
        block, waiting, size = TaskContext.get().partitionId() << 32, [], 0

        def packed():
            distinct = [pa.array(grams(part.column(text_col))[0]).unique() for whole in waiting for part in pieces_of(whole, text_col, CHUNK)]
            rows = pa.concat_batches(waiting)
            rows = pa.StructArray.from_arrays(rows.columns, fields=list(rows.schema))
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (pa.array(np.unique(np.concatenate(distinct))), rows)]
            return pa.RecordBatch.from_arrays([pa.array([block]), *lists], names=schema.names)

        for batch in batches:
            for part in pieces_of(batch, text_col, BLOCK_BYTES):
                waiting.append(part)
                size += len(utf8(part.column(text_col))[0])
                if size >= BLOCK_BYTES // 2:
                    yield packed()
                    block, waiting, size = block + 1, [], 0
        if waiting:
            yield packed()

    schema = StructType([StructField("block", LongType()), StructField("grams", ArrayType(LongType())), StructField("rows", ArrayType(docs.schema))])
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    folder = fresh_folder(docs.sparkSession, "gram-blocks")
    name = "gram_blocks_" + folder[-12:]
    docs.mapInArrow(pack, schema).write.bucketBy(min(size // BLOCK_BYTES + 1, MOST_BUCKETS), "block").options(path=folder, compression="zstd", **LARGE_ROWS).saveAsTable(name)
    return docs.sparkSession.table(name)


def add_scores(docs: DataFrame, trusted: list[DataFrame], toxic: list[DataFrame] | None, text_col: str = "text") -> DataFrame:
    """Add each text's ``perplexity`` per byte and its ``toxicity``: how much better the toxic model
    explains its worst stretch, in nats per byte. Both are NULL for empty and missing text, and
    ``toxicity`` without a toxic model."""
    docs, contrasted = docs.drop("perplexity", "toxicity"), toxic is not None
    blocks = gram_blocks(docs, text_col)
    asked = blocks.select(F.col("block").alias("asker"), F.explode("grams").alias("gram"))
    known = add_logarithms(asked.select("gram").distinct(), trusted, "fluent")
    known = add_logarithms(known, toxic, "toxic") if contrasted else known.withColumn("toxic", F.col("fluent"))
    known = staged(known.select("gram", F.col("fluent").cast("float"), (F.col("toxic") - F.col("fluent")).cast("float").alias("contrast")), "gram-scores")

    def score(key, table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("gram")
        known, fluent, contrast = (answers[c].to_numpy() for c in ("gram", "fluent", "contrast"))
        rows = pa.RecordBatch.from_struct_array(table["rows"].combine_chunks().flatten())
        perplexity, toxicity = [], []
        for part in pieces_of(rows, text_col, CHUNK):
            codes, starts = grams(part.column(text_col))
            codes = pa.array(codes).dictionary_encode()
            places = np.searchsorted(known, codes.dictionary.to_numpy())[codes.indices.to_numpy()]
            sums = np.concatenate([[0.0], np.cumsum(fluent[places], dtype=np.float64)])[starts]
            sizes = np.diff(starts)
            perplexity.append(pa.array(np.exp(-np.diff(sums) / np.maximum(sizes, 1)), mask=sizes == 0))
            toxicity.append(pa.array(worst_stretches(contrast[places], starts), mask=sizes == 0) if contrasted else pa.nulls(len(sizes), pa.float64()))
        return pa.Table.from_arrays([*rows.columns, pa.chunked_array(perplexity), pa.chunked_array(toxicity)], names=names)

    schema = StructType([*docs.schema, StructField("perplexity", DoubleType()), StructField("toxicity", DoubleType())])
    names = schema.names
    stored = blocks.select("block", "rows").groupBy("block")
    return stored.cogroup(asked.join(known, "gram").groupBy("asker")).applyInArrow(score, schema)


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, toxic_ids: DataFrame | None = None, quantile: float = 0.99, margin: float = 1.02,
                  toxic_margin: float = 1.15, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add ``perplexity``, ``threshold``, ``toxicity``, ``toxicity_threshold`` and ``kept`` to every row
    of ``docs`` (replacing such names).

    One model is trained on rows whose id is in the one column of ``trusted_ids``, another on those in
    ``toxic_ids``. One in HELD_OUT trusted texts is held out to set the thresholds: for a language,
    ``margin`` times the ``quantile`` of their perplexities, and
    ``toxic_margin`` times that of their toxicities.
    Languages without such text, and rows without a language, use those of all held-out text. Texts
    above either threshold are not kept. Empty and NULL texts have no scores and are kept, as is
    everything when there is no trusted text; without toxic text only perplexity counts. If too few
    texts are trusted to hold any out, all of them serve for both. Repeated rows are judged alike.
    """
    docs = docs.drop("perplexity", "threshold", "toxicity", "toxicity_threshold", "kept")
    trusted = rows_with_ids(docs.select(id_col, text_col, lang_col), trusted_ids, id_col).filter(F.length(text_col) > 0)
    held_out = F.pmod(F.xxhash64(text_col), F.lit(HELD_OUT)) == 0
    learned, measured = trusted.filter(~held_out), trusted.filter(held_out)
    if learned.isEmpty() or measured.isEmpty():
        learned = measured = trusted
    model = kneser_ney(count_grams(learned.select(text_col)))
    toxic = None
    if toxic_ids is not None:
        texts = rows_with_ids(docs.select(id_col, text_col), toxic_ids, id_col).filter(F.length(text_col) > 0)
        toxic = None if texts.isEmpty() else kneser_ney(count_grams(texts.select(text_col)))
    scores = staged(add_scores(measured, model, toxic, text_col).select(F.col(lang_col).alias("__lang"), "perplexity", "toxicity"), "trusted-scores")
    limits = [(F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("__limit"), (F.greatest(F.percentile_approx("toxicity", quantile, 10_000), F.lit(0.0)) * toxic_margin).alias("__toxic_limit")]
    overall = scores.agg(*limits).first()
    by_lang = scores.filter("__lang IS NOT NULL").groupBy("__lang").agg(*limits)
    scored = add_scores(docs, model, toxic, text_col)
    threshold, toxic_threshold = (F.coalesce(name, F.lit(overall[name]).cast("double")) for name in ("__limit", "__toxic_limit"))
    return scored.join(by_lang, scored[lang_col] == by_lang["__lang"], "left").select(
        *[scored[c] for c in docs.columns], "perplexity", threshold.alias("threshold"), "toxicity", toxic_threshold.alias("toxicity_threshold"),
        (F.coalesce(F.col("perplexity") <= threshold, F.lit(True)) & F.coalesce(F.col("toxicity") <= toxic_threshold, F.lit(True))).alias("kept"))
