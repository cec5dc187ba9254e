"""Encode texts with a SentencePiece vocabulary by joins, and decode ids back.

Texts are cut between any two characters that stand side by side in no piece, as nothing merges
across such a place. Every distinct part, here called a word, is encoded once: its substrings are joined to the table of
pieces, which gives a lattice of edges; edges are grouped by word; and a higher-order ``aggregate``
folds the lattice into the word's pieces. A BPE vocabulary defines the right path by the order of
its merges, not by the best sum of scores, so the fold applies the best merge at each step.

Texts are never shuffled. They are stored in blocks, as places in their block's list of distinct
words. Only these lists are dealt out by word, once: each word is encoded where its blocks' requests
for it already are, and its ids go back to them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdq.llm.arrays import LARGE_ROWS, ranges, texts
from tripdq.llm.fingerprints import MOST_BUCKETS
from tripdq.llm.tokens import pieces_of
from tripdq.session import fresh_folder

#: What a space becomes inside pieces.
SPACE = "▁"
#: Longer words are rare; the tokenizer library encodes them, as folding takes cubic time.
LONGEST_WORD = 40
#: Bytes of text in a stored block; larger blocks ask for fewer words in all.
BLOCK_BYTES = 16 << 20
#: Requests for words that one task answers. Several blocks ask for most words, so it folds fewer lattices.
TASK_WORDS = 50_000
#: Words of a block whose ids are put in place at a time.
STEP = 1 << 20
#: A character that is in no piece, so nothing merges with it.
APART = "\x01"


@lru_cache(maxsize=2)
def _model(model_file: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """The vocabulary's ordinary pieces: ``piece``, ``id`` and ``score``."""
    model = _model(model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return spark.createDataFrame(pa.table({"piece": [model.id_to_piece(i) for i in ids], "id": pa.array(ids, pa.int32()), "score": [model.get_score(i) for i in ids]}))


@lru_cache(maxsize=2)
def _neighbours(model_file: str) -> tuple[np.ndarray, np.ndarray]:
    """A number for every character (0: in no piece), and which of these follow each other in a piece."""
    model = _model(model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    known = sorted({ord(c) for piece in pieces for c in piece})
    number = np.zeros(0x110000, np.uint16)
    number[known] = np.arange(1, len(known) + 1)
    follow = np.zeros((len(known) + 1, len(known) + 1), bool)
    for piece in pieces:
        own = number[[ord(c) for c in piece]]
        follow[own[:-1], own[1:]] = True
    return number, follow


def split_words(column: pa.Array, model_file: str) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts end to end, and where each text starts (one more at the end).

    As pieces see them, texts that are not empty have a space in front, and spaces are replaced.
    """
    number, follow = _neighbours(model_file)
    spaced = [SPACE + text.replace(" ", SPACE) if text else "" for text in column.to_pylist()]
    starts = np.concatenate([[0], np.cumsum([len(text) for text in spaced])]).astype(np.int64)
    whole = "".join(spaced)
    points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    numbers = number[points]
    cut = np.ones(len(points) + 1, bool)
    cut[1:-1] = ~follow[numbers[:-1], numbers[1:]]
    cut[starts] = True
    cuts = np.flatnonzero(cut) if len(points) else np.zeros(1, np.int64)
    width = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
    place = np.concatenate([[0], np.cumsum(width, dtype=np.int64)])
    words = texts(np.frombuffer(whole.encode(), np.uint8), place[cuts]).dictionary_encode()
    return words, np.searchsorted(cuts, starts)


def encode_words(words: DataFrame, model_file: str) -> DataFrame:
    """The piece ids of each distinct ``word`` of at most LONGEST_WORD characters."""
    model, spark = _model(model_file), words.sparkSession
    pieces = piece_table(spark, model_file)
    longest = max(len(model.id_to_piece(i)) for i in range(model.get_piece_size()) if not model.is_byte(i))
    first_byte = model.piece_to_id("<0x00>")
    spans = (
        words.select("word", F.length("word").alias("n"))
        .select("word", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("start"))
        .select("word", "start", F.explode(F.sequence(F.col("start") + 1, F.least(F.col("n"), F.col("start") + longest))).alias("stop"))
        .withColumn("piece", F.expr("substring(word, start + 1, stop - start)"))
    )
    # The vocabulary has a fixed size of some ten thousand rows. A word's first character stays
    # even if it is no piece, so that every word has a row.
    found = spans.join(F.broadcast(pieces), "piece", "left").filter("id IS NOT NULL OR (start = 0 AND stop = 1)")
    lattice = found.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct((F.col("start") * 64 + F.col("stop")).alias("span"), F.struct("score", "id").alias("edge")))).alias("edges"))
    edge = lambda start, stop: F.try_element_at("edges", start * 64 + stop)

    def merge(cuts: Column, _: Column) -> Column:
        """Remove the cut whose two sides form the best piece, the leftmost of equals."""
        scores = F.transform(F.sequence(F.lit(2), F.size(cuts) - 1), lambda i: F.struct(edge(F.get(cuts, i - 2), F.get(cuts, i))["score"].alias("score"), (-F.get(cuts, i - 1)).alias("at")))
        best = F.array_max(F.filter(scores, lambda x: x["score"].isNotNull()))
        # ``best`` stands outside any lambda over the cuts, which would compute it for each of them.
        return F.when(F.size(cuts) < 3, cuts).otherwise(F.array_remove(cuts, F.coalesce(-best["at"], F.lit(-1))))

    steps = F.sequence(F.lit(0), F.length("word"))
    cuts = F.aggregate(steps, steps, merge)

    def ids_of(start: Column, stop: Column) -> Column:
        code = F.hex(F.encode(F.substring("word", start + 1, stop - start), "UTF-8"))
        spelled = F.transform(F.sequence(F.lit(1), F.length(code), F.lit(2)), lambda i: F.conv(F.substring(code, i, F.lit(2)), 16, 10).cast("int") + first_byte)
        found = edge(start, stop)["id"]
        return F.when(found.isNotNull(), F.array(found)).otherwise(spelled)

    return lattice.withColumn("cuts", cuts).select(
        "word", F.flatten(F.transform(F.slice("cuts", 2, F.size("cuts")), lambda stop, i: ids_of(F.get("cuts", i), stop))).alias("ids"))


def encode_long_words(words: DataFrame, model_file: str) -> DataFrame:
    """The piece ids of each ``word`` from the library."""

    def encode(batches):
        model = _model(model_file)
        before = len(model.encode(APART))
        for batch in batches:
            found = model.encode([APART + w.replace(SPACE, " ") for w in batch.column("word").to_pylist()], num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array([ids[before:] for ids in found], pa.list_(pa.int32()))], names=["word", "ids"])

    return words.mapInArrow(encode, "word string, ids array<int>")


def word_blocks(docs: DataFrame, model_file: str) -> DataFrame:
    """Store texts as blocks of about BLOCK_BYTES, each one row: its ``doc_ids``, its distinct
    ``words``, the place in them of every word of its texts, and where texts start. The places
    (``codes``) are 32-bit numbers; frequent words have low ones, and all lowest bytes come first, so
    that they compress well.

    The rows are bucketed by ``block`` as they are written, without a shuffle.
    """

    def pack(batches):
        block, waiting, size = TaskContext.get().partitionId() << 32, [], 0

        def packed():
            ids, words, starts = zip(*waiting)
            words = pa.chunked_array(words).unify_dictionaries()
            codes = np.concatenate([part.indices.to_numpy() for part in words.chunks]).astype(np.uint32)
            listed = np.argsort(-np.bincount(codes), kind="stable")
            codes = np.argsort(listed).astype(np.uint32)[codes]
            before = np.cumsum([0, *map(len, words.chunks)])
            starts = np.concatenate([*(part[:-1] + n for part, n in zip(starts, before)), before[-1:]])
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (pa.concat_arrays(ids), pa.array(starts), words.chunk(0).dictionary.take(pa.array(listed)).cast(pa.string()))]
            return pa.RecordBatch.from_arrays([pa.array([block]), *lists, pa.array([codes.view(np.uint8).reshape(-1, 4).tobytes("F")])], names=["block", "doc_ids", "starts", "words", "codes"])

        for batch in batches:
            for part in pieces_of(batch, "text"):
                waiting.append((part.column("doc_id"), *split_words(part.column("text"), model_file)))
                size += part.column("text").nbytes
                if size >= BLOCK_BYTES:
                    yield packed()
                    block, waiting, size = block + 1, [], 0
        if waiting:
            yield packed()

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = fresh_folder(docs.sparkSession, "word-blocks")
    name = "word_blocks_" + folder[-12:]
    packed = docs.mapInArrow(pack, "block long, doc_ids array<long>, starts array<long>, words array<string>, codes binary")
    packed.write.bucketBy(min(size // BLOCK_BYTES + 1, MOST_BUCKETS), "block").options(path=folder, compression="zstd", **LARGE_ROWS).saveAsTable(name)
    return docs.sparkSession.table(name)


def word_requests(blocks: DataFrame) -> DataFrame:
    """Store which block (``asker``) has which ``word`` at which ``place`` of its list, bucketed by
    word, so that words are made distinct, encoded and joined back without moving them again."""
    spark, folder = blocks.sparkSession, fresh_folder(blocks.sparkSession, "word-requests")
    name = "word_requests_" + folder[-12:]
    tasks = min((blocks.agg(F.sum(F.size("words"))).first()[0] or 0) // TASK_WORDS + 1, MOST_BUCKETS)
    asked = blocks.select(F.col("block").alias("asker"), F.posexplode("words").alias("place", "word")).repartition(tasks, "word")
    asked.write.bucketBy(tasks, "word").sortBy("word").options(path=folder, compression="zstd").saveAsTable(name)
    return spark.table(name)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of every text: ``doc_id`` and ``ids``, as the tokenizer library gives them.

    NULL and empty texts have no ids; rows that share an id are encoded each; an empty table gives
    no rows. ``model_file`` must be readable on every executor.
    """
    blocks = word_blocks(docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")), model_file)
    asked, short = word_requests(blocks), F.length("word") <= LONGEST_WORD
    answered = [part.join(encode(part.select("word").distinct(), model_file), "word").select("asker", "place", "ids")
                for part, encode in ((asked.filter(short), encode_words), (asked.filter(~short), encode_long_words))]

    def assemble(key, table: pa.Table, answers: pa.Table) -> pa.Table:
        lists = answers.sort_by("place")["ids"].combine_chunks()
        sizes, known = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int32), lists.flatten().to_numpy()
        first = np.cumsum(sizes) - sizes
        codes = np.frombuffer(table["codes"][0].as_buffer(), np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0]
        ends = np.zeros(len(codes) + 1, np.int32)
        np.cumsum(sizes[codes], out=ends[1:])
        ids = np.empty(ends[-1], np.int32)
        for i in range(0, len(codes), STEP):
            part = codes[i : i + STEP]
            ids[ends[i] : ends[i + len(part)]] = known[ranges(first[part], sizes[part])]
        return pa.table({"doc_id": table["doc_ids"][0].values, "ids": pa.ListArray.from_arrays(pa.array(ends[table["starts"][0].values.to_numpy()]), pa.array(ids))})

    stored = blocks.select("block", "doc_ids", "starts", "codes").groupBy("block")
    return stored.cogroup(answered[0].unionByName(answered[1]).groupBy("asker")).applyInArrow(assemble, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Turn ``ids`` back into ``text`` by joining each distinct id's bytes; NULL ids give NULL."""
    model, spark = _model(model_file), encoded.sparkSession
    size = range(model.get_piece_size())
    code = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
    # One array for the whole vocabulary, of fixed size, sent along with every task.
    spelled = spark.createDataFrame(pa.table({"spelled": [[code(i).hex() for i in size]]}))
    text = F.decode(F.unhex(F.array_join(F.transform("ids", lambda i: F.get("spelled", i)), "")), "UTF-8")
    return encoded.crossJoin(F.broadcast(spelled)).withColumn("text", F.regexp_replace(text, "^ ", "")).drop("spelled")
