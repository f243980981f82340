"""The operators applied to whole tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import chat, codes, decontaminate, digests, embeddings, lines, minhash, mixing, negatives, pii, quality, substrings, toxicity
from wearcast.llm.scratch import Scratch
from wearcast.sources.tables import read_table

# Session setting with the secret that surrogates depend on.
SURROGATE_KEY = "wearcast.surrogates.key"


def fold(parts: int) -> Column:
    """Part 0, 1, ... of a document by a checksum of its id, to hold some labels out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def trained_part(labels: DataFrame, parts: int, held_out: int) -> DataFrame:
    """The labels that a model may learn from."""
    return labels.where(fold(parts) != held_out)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format logged conversations for chat training and digest what a reader gets back.

    Each row (conv_id, turn, role, text) is one message. The turns are parsed from the
    formatted text, and the learned text is taken from under its loss mask.
    """
    events = conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("event"), "role", "text")
    formatted = chat.render(chat.fold_events(events))
    turns = chat.read_turns("text")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumns({"turns": turns, "learned": chat.read_learned("text", "loss_spans")}).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document keeps once passages repeated from earlier ones are removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = substrings.remove_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced by surrogates.

    The secret key comes from the session setting ``wearcast.surrogates.key``. Whoever knows it can
    test guesses against the surrogates, so it has no default.
    """
    key = spark.conf.get(SURROGATE_KEY, None)
    if not key:
        raise ValueError(f"set {SURROGATE_KEY} to a secret of your own")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, key)


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier line of the corpus."""
    return lines.drop_similar_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of sources with weights 5, 2, 1 takes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, decided in a new index."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    index = digests.DigestIndex(spark, f"{Scratch(spark).root}/index", expected=docs.count())
    return index.add(docs).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also edited, with the alignment score."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate.benchmark_copies(docs, read_table(spark, data_dir, "benchmark")).drop("text_hash")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of eight hex pairs for all embeddings, with the error that they leave."""
    coded = codes.vector_codes(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    pairs = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return codes.with_label_error(coded).select(
        "vec_id",
        F.array_join(pairs, "").alias("code"),
        "error",
        "label_error",
        F.sha2(F.col("codebooks").cast("binary"), 256).alias("codebooks_sha256"),
    )


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth id."""
    return negatives.hard_negatives(embeddings.select("vec_id", "embedding", "label"), F.col("vec_id") % 100 == 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, trained_part(read_table(spark, data_dir, "labels"), 5, 0))
    scored = quality.score_quality(docs, model)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, trained_part(read_table(spark, data_dir, "labels"), 3, 1))
    scored = toxicity.score_toxicity(docs, model)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", predicted)
