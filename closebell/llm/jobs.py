"""Corpus jobs over a folder of tables: documents, pages and embeddings.

Each function takes a session and the folder and returns one row per document,
page or vector (or per piece or search hit), which tells what the operator did to it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm import alignment, embedding_dedup, language, packing, personal_data, repeated_passages, sharding, simhash, token_store, vector_search, warc, whitening, word_pieces
from closebell.llm.running_totals import with_running_total
from closebell.llm.vector_tiles import usable
from closebell.session import ship_package
from closebell.sources.workspace import ensure_checkpoint_dir, fresh_workspace

WORD_END_ID = 2
SEQUENCE_END_ID = 0
SEQUENCE_TOKENS = 2048
SHARDS = 8
WHITENED_COMPONENTS = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """True for the quarter of documents that language models aren't trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.filter(~is_held_out()))
    found = language.identify(docs.select("doc_id", F.col("text").cast("string").alias("text")), model)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; the smallest id of each is kept."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = embedding_dedup.near_duplicate_vectors(vectors, "vec_id", "embedding", 0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, and report what reading them back gives."""
    path = fresh_workspace(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.page_digests(warc.read_pages(spark, path))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest of the plain finds, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.col("text").cast("string").alias("text"))
    found = personal_data.find_personal_data(docs, personal_data.fit_detector(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(listed("plain_spans"), 256).alias("base_sha256"),
        listed("all_spans").alias("spans"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and a digest of the text that they decode to."""
    model_file = tokenizer_file("piece_bpe_32k.model")
    encoded = word_pieces.encode_pieces(read_table(spark, data_dir, "documents"), model_file)
    return word_pieces.decode_pieces(encoded, model_file).select("doc_id", "ids", F.sha2("text", 256).alias("text_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, with equal texts together."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    placed = sharding.assign_shards(rows, "digest", "size", SHARDS, order_by=["doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHashes of 4-word shingles differ in at most 4 bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files, and report what reading them back gives."""
    path = fresh_workspace(spark, "token-ids")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_token_ids(docs, path, tokenizer_file("word_bpe_49k.json"), WORD_END_ID)
    stored = token_store.ids_digest(token_store.read_token_ids(spark, path))
    return with_running_total(stored, ["doc_id"], "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest product in steps of 1/64."""
    vector = F.col("embedding").cast("array<double>")
    # rounding down would make finite numbers of NaN and infinity
    steps = F.when(usable(vector), F.transform(vector, lambda x: F.floor(x * 64).cast("double")))
    wanted = F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False))
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), "vec_id", steps, wanted, k=20)


def packed(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) packed into sequences of 2,048 tokens: one row per piece, with its place."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_END_ID, SEQUENCE_TOKENS)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(digests, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest components of all embeddings in steps of 1/64: one row per vector and component.

    Vectors that are null, or hold null, NaN or infinity, take no part. `deviation` is null
    where it doesn't fit into a long.
    """
    ensure_checkpoint_dir(spark)
    vector = F.col("embedding").cast("array<double>")
    steps = F.transform(vector, lambda c: F.floor(c * 64) + 1_000_000)
    rows = read_table(spark, data_dir, "embeddings").filter(usable(vector)).select("vec_id", steps.alias("steps")).checkpoint()
    model = whitening.fit_whitening(rows, "steps", WHITENED_COMPONENTS)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    whitened = whitening.whiten(rows, "steps", model)
    error = whitening.identity_error(whitened)
    n, sums = F.lit(model.rows).cast("long"), F.lit(model.sums.tolist()).cast("array<long>")
    apart = F.zip_with("steps", sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda done, a: F.try_add(done, F.try_multiply(a, a)))
    explained = F.lit((model.variances / model.total_variance).tolist()).cast("array<double>")
    return (
        whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            F.element_at(explained, F.col("place") + 1).alias("explained"),
            F.lit(error).cast("double").alias("identity_error"),
        )
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with corpus-wide counts of their links."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    aligned = alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    stored = aligned.select("doc_id", "row", "n_a", "n_b", "n_groups", digest, "pairs", "uses").checkpoint()
    # two cuttings of a text with so many common cuts overlap this often
    links = (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links")
    return alignment.with_pair_counts(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", links, "n_best", "count_sum", "groups_sha256"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 or more words that occurred before."""
    ensure_checkpoint_dir(spark)
    left = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"), window=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
