"""SentencePiece encoding and decoding with a byte-pair model, as a relational lattice.

Documents are dealt into buckets once. In each bucket every distinct word, or part
of a word where the model allows cutting it, is encoded once: its substrings are exploded and equi-joined to the table of pieces,
the pieces found are the edges of the word's lattice, and a higher-order aggregate
folds them into one path. The texts then take the ids of their words.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Pieces never go on from a visible character into a blank, so a text can be cut into words there.
WORD = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
# Where no piece holds both Latin letters and other characters, words are cut between these too.
PART = f"{SPACE}*[{LATIN}]+|{SPACE}*[^{SPACE}{LATIN}]+|{SPACE}+"
# Symbols whose boundaries fit into a 64-bit mask; the library encodes words with longer parts.
LONGEST_PART = 62
# Text per bucket: larger buckets repeat fewer words, smaller ones need less memory.
BUCKET_BYTES = 8 << 20


@functools.cache
def _model(model_file: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


def plain_pieces(model_file: str) -> list[int]:
    """The ids of pieces that stand for text, best score first."""
    model = _model(model_file)
    plain = [
        i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    ]
    return sorted(plain, key=lambda i: (-model.get_score(i), i))


def part_pattern(model_file: str) -> str:
    """The finest pattern for cutting texts that cuts none of the model's pieces."""
    model, whole = _model(model_file), re.compile(PART).fullmatch
    return PART if all(whole(model.id_to_piece(i)) for i in plain_pieces(model_file)) else WORD


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """The model's pieces of two or more characters and their ranks (0 merges first)."""
    model = _model(model_file)
    ranked = map(model.id_to_piece, plain_pieces(model_file))
    pieces = [(piece, rank) for rank, piece in enumerate(ranked) if len(piece) > 1]
    return spark.createDataFrame(pieces, "piece string, rank long")


def word_cuts(words: DataFrame, pieces: DataFrame, keys: list[str], longest_piece: int) -> DataFrame:
    """Encode each distinct `word` (2 to 62 characters) within `keys`: `cuts` has a bit for each end of a piece.

    Words that hold no piece of two or more characters are left out. An edge is one
    number, made of its rank, start and length. One pass over the edges by rank is
    enough: a piece is made of two others that rank before it, so at its turn those
    stand side by side, or a piece across its ends has already won.
    The edges are grouped by a running number first: they arrive in its order, so
    sorting them compares hardly any words.
    """
    size = F.char_length("word")
    edges = (
        words.withColumn("number", F.monotonically_increasing_id())
        .withColumn("start", F.explode(F.sequence(F.lit(0), size - 2)))
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.least(F.lit(longest_piece), size - F.col("start")))))
        .withColumn("piece", F.substring("word", F.col("start") + 1, F.col("length")))
        .join(F.broadcast(pieces), "piece")
        .select("number", *keys, "word", (F.col("rank") * 4096 + F.col("start") * 64 + F.col("length")).cast("int").alias("edge"))
    )
    lattice = edges.groupBy("number", *keys, "word").agg(F.sort_array(F.collect_list("edge")).alias("edges"))

    def merge(cuts: Column, edge: Column) -> Column:
        # shifts use the lowest six bits of their distance alone: here the length, then the start
        one, start = F.lit(1).cast("long"), F.shiftright(edge, 6)
        ends = _shift(_shift(one, edge) + 1, start)
        inside = _shift(_shift(one, edge) - 2, start)
        joins_two = (cuts.bitwiseOR(ends) == cuts) & (F.bit_count(cuts.bitwiseAND(inside)) == 1)
        return F.when(joins_two, cuts.bitwiseAND(F.bitwise_not(inside))).otherwise(cuts)

    every_symbol = F.expr("shiftleft(2L, char_length(word)) - 1")
    return lattice.select(*keys, "word", F.aggregate("edges", every_symbol, merge).alias("cuts"))


def _shift(value: Column, by: Column) -> Column:
    return F.call_function("shiftleft", value, by)


class WordIds(dict):
    """The ids of words as bytes, made when first asked for from the cuts of their parts."""

    def __init__(self, model_file: str, pattern: str, parts: list[str], cuts: list[int]):
        self.model = _model(model_file)
        self.ids = functools.cache(self._piece_ids)
        self.split = re.compile(pattern).findall
        self.cuts = dict(zip(parts, cuts, strict=True))

    def _piece_ids(self, piece: str) -> tuple[int, ...]:
        number = self.model.piece_to_id(piece)
        if number != self.model.unk_id():
            return (number,)
        return tuple(self.model.piece_to_id(f"<0x{b:02X}>") for b in piece.encode())

    def __missing__(self, word: str) -> bytes:
        parts, ids = self.split(word), array("i")
        if max(map(len, parts)) > LONGEST_PART:
            # the library puts the first blank there itself
            ids.extend(self.model.encode(word.removeprefix(SPACE)))
        else:
            for part in parts:
                start, mask = 0, self.cuts.get(part, -1)  # without any longer piece, each character is one
                for end in range(1, len(part) + 1):
                    if mask >> end & 1:
                        ids.extend(self.ids(part[start:end]))
                        start = end
        self[word] = found = ids.tobytes()
        return found


def text_words(text: str) -> list[str]:
    """The words of a text that isn't empty, each with the blanks before it, as `WORD` cuts them."""
    if text[0] == " " or "  " in text or SPACE in text:
        return re.findall(WORD, SPACE + text.replace(" ", SPACE))
    return (SPACE + text.replace(" ", f" {SPACE}")).split(" ")


def encode_pieces(docs: DataFrame, model_file: str, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The ids of each row of `docs` (doc_id, text), as the SentencePiece library gives them: doc_id and ids.

    For byte-pair models with an unchanged text (no normalisation), a blank put
    before it and bytes for unknown characters. A null or empty text has no ids.
    The text is shuffled once; all later steps stay within its buckets.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets))).repartition(4 * buckets, "bucket")
    pattern = part_pattern(model_file)
    marked = F.concat(F.lit(SPACE), F.translate("text", " ", SPACE))
    words = (
        dealt.select("bucket", "doc_id", F.explode(F.regexp_extract_all(marked, F.lit(f"({pattern})"), F.lit(1))).alias("word"))
        .groupBy("bucket", "word")
        .agg(F.count("doc_id").alias("uses"))
        # always true; with it both sides need the same columns, and one shuffle serves both
        .filter("uses >= 0")
        .filter(F.char_length("word").between(2, LONGEST_PART))
    )
    pieces = piece_table(spark, model_file)
    longest = pieces.agg(F.max(F.char_length("piece"))).first()[0]
    cuts = word_cuts(words, pieces, ["bucket"], longest).withColumnRenamed("bucket", "of_bucket")

    def assemble(texts: pa.Table, known: pa.Table) -> pa.Table:
        ids_of = WordIds(model_file, pattern, known["word"].to_pylist(), known["cuts"].to_pylist())
        batches = []
        for batch in texts.to_batches(max_chunksize=500):
            ids = [b"".join(map(ids_of.__getitem__, text_words(t))) if t else b"" for t in batch["text"].to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            batches.append(pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"]))
        return pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))]))

    return dealt.groupBy("bucket").cogroup(cuts.groupBy("of_bucket")).applyInArrow(assemble, "doc_id long, ids array<int>")


@functools.cache
def piece_texts(model_file: str) -> str:
    """What each id adds to a text: its bytes in hexadecimal, joined by commas. Control ids add nothing."""
    model = _model(model_file)

    def added(number: int) -> str:
        piece = model.id_to_piece(number)
        if model.is_byte(number):
            return piece[3:-1]  # <0xHH>
        return "" if model.is_control(number) else piece.replace(SPACE, " ").encode().hex()

    return ",".join(map(added, range(model.get_piece_size())))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add `text` to the rows of `encoded` (doc_id, ids), for ids as `encode_pieces` gives them.

    No ids give an empty text, null gives null. The blank that encoding put first is taken off.
    """
    pieces = F.split(F.lit(piece_texts(model_file)), ",")
    joined = F.array_join(F.transform("ids", lambda i: F.get(pieces, i)), "")
    return encoded.select("doc_id", "ids", F.unhex(F.substring(joined, 3, 2**31 - 1)).cast("string").alias("text"))
